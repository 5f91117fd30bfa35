-- Precision, recall, F1 and support per class, and their support-weighted means.
WITH truth AS (SELECT visit_number, min(trip_type) AS trip_type FROM scan_train GROUP BY visit_number),
scores AS (SELECT DISTINCT * FROM trip_scores),
scored AS (
  SELECT s.visit_number, t.trip_type, [trip_type_3, trip_type_4, trip_type_5, trip_type_6, trip_type_7, trip_type_8, trip_type_9, trip_type_12, trip_type_14, trip_type_15, trip_type_18, trip_type_19, trip_type_20, trip_type_21, trip_type_22, trip_type_23, trip_type_24, trip_type_25, trip_type_26, trip_type_27, trip_type_28, trip_type_29, trip_type_30, trip_type_31, trip_type_32, trip_type_33, trip_type_34, trip_type_35, trip_type_36, trip_type_37, trip_type_38, trip_type_39, trip_type_40, trip_type_41, trip_type_42, trip_type_43, trip_type_44, trip_type_999] AS probs
  FROM scores s JOIN truth t USING (visit_number)
),
pred AS (
  SELECT *, [3, 4, 5, 6, 7, 8, 9, 12, 14, 15, 18, 19, 20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43, 44, 999][list_position(probs, list_max(probs))] AS predicted FROM scored
),
cls AS (SELECT trip_type AS c FROM pred UNION SELECT predicted FROM pred),
per AS (
  SELECT c AS trip_class,
         (SELECT count(*) FROM pred WHERE predicted = c AND trip_type = c) AS correct,
         (SELECT count(*) FROM pred WHERE predicted = c) AS npred,
         (SELECT count(*) FROM pred WHERE trip_type = c) AS support
  FROM cls
),
pr AS (
  SELECT trip_class, CASE WHEN npred > 0 THEN correct / npred ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN correct / support ELSE 0.0 END AS recall, support FROM per
),
f AS (SELECT trip_class, precision, recall,
             CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
             support FROM pr)
SELECT trip_class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT NULL, sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f
