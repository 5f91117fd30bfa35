-- Lines lacking a barcode, a department or a fineline.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
  UNION ALL
  SELECT DISTINCT 'test' AS split, line_id, CAST(NULL AS INTEGER) AS trip_type, visit_number, weekday, upc,
         scan_count, department_description, fineline_number
  FROM scan_test
)
SELECT split, line_id, visit_number, trip_type, upc IS NULL AS upc_null,
       department_description IS NULL AS department_null, fineline_number IS NULL AS fineline_null
FROM lines
WHERE upc IS NULL OR department_description IS NULL OR fineline_number IS NULL
