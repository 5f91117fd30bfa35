-- Trip classes coded 0..n-1 in ascending numeric order.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
)
SELECT trip_type, CAST(row_number() OVER (ORDER BY trip_type) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT trip_type FROM lines WHERE trip_type IS NOT NULL)
