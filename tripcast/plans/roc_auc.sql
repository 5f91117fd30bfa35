-- Share of positive-negative pairs ranked correctly per class, ties one half.
WITH truth AS (SELECT visit_number, min(trip_type) AS trip_type FROM scan_train GROUP BY visit_number),
scores AS (SELECT DISTINCT * FROM trip_scores),
scored AS (
  SELECT s.visit_number, t.trip_type, [trip_type_3, trip_type_4, trip_type_5, trip_type_6, trip_type_7, trip_type_8, trip_type_9, trip_type_12, trip_type_14, trip_type_15, trip_type_18, trip_type_19, trip_type_20, trip_type_21, trip_type_22, trip_type_23, trip_type_24, trip_type_25, trip_type_26, trip_type_27, trip_type_28, trip_type_29, trip_type_30, trip_type_31, trip_type_32, trip_type_33, trip_type_34, trip_type_35, trip_type_36, trip_type_37, trip_type_38, trip_type_39, trip_type_40, trip_type_41, trip_type_42, trip_type_43, trip_type_44, trip_type_999] AS probs
  FROM scores s JOIN truth t USING (visit_number)
),
pred AS (
  SELECT *, [3, 4, 5, 6, 7, 8, 9, 12, 14, 15, 18, 19, 20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43, 44, 999][list_position(probs, list_max(probs))] AS predicted FROM scored
),
long AS (
  SELECT [3, 4, 5, 6, 7, 8, 9, 12, 14, 15, 18, 19, 20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43, 44, 999][i] AS trip_class, probs[i] AS p, CASE WHEN trip_type = [3, 4, 5, 6, 7, 8, 9, 12, 14, 15, 18, 19, 20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43, 44, 999][i] THEN 1 ELSE 0 END AS pos
  FROM scored, range(1, 39) r(i)
),
counts AS (SELECT trip_class, sum(pos) AS P, sum(1 - pos) AS N FROM long GROUP BY trip_class
           HAVING sum(pos) > 0 AND sum(1 - pos) > 0),
pairs AS (
  SELECT a.trip_class, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS s
  FROM long a JOIN long b ON a.trip_class = b.trip_class AND a.pos = 1 AND b.pos = 0
  GROUP BY a.trip_class
)
SELECT trip_class, CAST(P AS BIGINT) AS positives, CAST(N AS BIGINT) AS negatives, s / (P * N) AS auc
FROM counts JOIN pairs USING (trip_class)
