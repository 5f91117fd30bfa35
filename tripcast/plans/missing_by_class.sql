-- Lines per class lacking barcode and fineline, and also department.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
)
SELECT trip_type, count(*) AS no_barcode_fineline,
       count(*) FILTER (WHERE department_description IS NULL) AS no_department_too
FROM lines WHERE upc IS NULL AND fineline_number IS NULL GROUP BY trip_type
