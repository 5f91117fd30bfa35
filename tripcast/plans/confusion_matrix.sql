-- Visits by true and predicted class over the full class grid.
WITH truth AS (SELECT visit_number, min(trip_type) AS trip_type FROM scan_train GROUP BY visit_number),
scores AS (SELECT DISTINCT * FROM trip_scores),
scored AS (
  SELECT s.visit_number, t.trip_type, [trip_type_3, trip_type_4, trip_type_5, trip_type_6, trip_type_7, trip_type_8, trip_type_9, trip_type_12, trip_type_14, trip_type_15, trip_type_18, trip_type_19, trip_type_20, trip_type_21, trip_type_22, trip_type_23, trip_type_24, trip_type_25, trip_type_26, trip_type_27, trip_type_28, trip_type_29, trip_type_30, trip_type_31, trip_type_32, trip_type_33, trip_type_34, trip_type_35, trip_type_36, trip_type_37, trip_type_38, trip_type_39, trip_type_40, trip_type_41, trip_type_42, trip_type_43, trip_type_44, trip_type_999] AS probs
  FROM scores s JOIN truth t USING (visit_number)
),
pred AS (
  SELECT *, [3, 4, 5, 6, 7, 8, 9, 12, 14, 15, 18, 19, 20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43, 44, 999][list_position(probs, list_max(probs))] AS predicted FROM scored
),
classes AS (SELECT unnest([3, 4, 5, 6, 7, 8, 9, 12, 14, 15, 18, 19, 20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43, 44, 999]) AS c),
counts AS (SELECT trip_type AS truth, predicted, count(*) AS n FROM pred GROUP BY ALL)
SELECT a.c AS truth, b.c AS predicted, CAST(coalesce(n, 0) AS BIGINT) AS visits
FROM classes a CROSS JOIN classes b LEFT JOIN counts ON counts.truth = a.c AND counts.predicted = b.c
