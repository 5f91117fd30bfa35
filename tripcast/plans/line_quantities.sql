-- Units bought, returned and in total per distinct line.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
  UNION ALL
  SELECT DISTINCT 'test' AS split, line_id, CAST(NULL AS INTEGER) AS trip_type, visit_number, weekday, upc,
         scan_count, department_description, fineline_number
  FROM scan_test
)
SELECT split, line_id, visit_number, scan_count,
       CASE WHEN scan_count IS NULL THEN NULL ELSE greatest(scan_count, 0) END AS purchase,
       CASE WHEN scan_count IS NULL THEN NULL ELSE greatest(-scan_count, 0) END AS refund,
       abs(scan_count) AS total
FROM lines
