-- Units bought and returned by the average labelled visit of each class.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
)
SELECT trip_type, count(DISTINCT visit_number) AS visits,
       CAST(sum(greatest(scan_count, 0)) AS BIGINT) AS purchased,
       CAST(sum(greatest(-scan_count, 0)) AS BIGINT) AS refunded,
       sum(greatest(scan_count, 0)) / count(DISTINCT visit_number) AS avg_purchase,
       sum(greatest(-scan_count, 0)) / count(DISTINCT visit_number) AS avg_refund
FROM lines GROUP BY trip_type
