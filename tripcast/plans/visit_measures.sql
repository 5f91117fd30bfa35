-- One row per labelled visit: smallest class, units bought and returned, lines.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
)
SELECT visit_number, min(trip_type) AS trip_type,
       CAST(coalesce(sum(greatest(scan_count, 0)), 0) AS BIGINT) AS purchase,
       CAST(coalesce(sum(greatest(-scan_count, 0)), 0) AS BIGINT) AS refund,
       count(*) AS lines
FROM lines GROUP BY visit_number
