-- Lines per raw barcode digit count; missing counts as 1.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
  UNION ALL
  SELECT DISTINCT 'test' AS split, line_id, CAST(NULL AS INTEGER) AS trip_type, visit_number, weekday, upc,
         scan_count, department_description, fineline_number
  FROM scan_test
)
SELECT split, CAST(CASE WHEN upc IS NULL OR upc = 0 THEN 1 ELSE length(CAST(abs(upc) AS VARCHAR)) END AS INTEGER) AS digits,
       count(*) AS lines
FROM lines GROUP BY ALL
