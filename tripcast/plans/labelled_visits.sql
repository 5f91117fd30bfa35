-- Distinct labelled visits with their smallest trip class.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
)
SELECT visit_number, min(trip_type) AS trip_type FROM lines GROUP BY visit_number
