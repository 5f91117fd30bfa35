-- Units bought, returned, in total, and lines per visit.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
  UNION ALL
  SELECT DISTINCT 'test' AS split, line_id, CAST(NULL AS INTEGER) AS trip_type, visit_number, weekday, upc,
         scan_count, department_description, fineline_number
  FROM scan_test
)
SELECT split, visit_number,
       CAST(coalesce(sum(greatest(scan_count, 0)), 0) AS BIGINT) AS purchase,
       CAST(coalesce(sum(greatest(-scan_count, 0)), 0) AS BIGINT) AS refund,
       CAST(coalesce(sum(abs(scan_count)), 0) AS BIGINT) AS total,
       count(*) AS lines
FROM lines GROUP BY split, visit_number
