-- Position of each line's department in the fixed department list.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
  UNION ALL
  SELECT DISTINCT 'test' AS split, line_id, CAST(NULL AS INTEGER) AS trip_type, visit_number, weekday, upc,
         scan_count, department_description, fineline_number
  FROM scan_test
),
codes AS (SELECT department_description, min(dept_code) AS dept_code FROM department_codes GROUP BY department_description)
SELECT l.split, l.line_id, l.department_description, c.dept_code
FROM lines l LEFT JOIN codes c ON l.department_description IS NOT DISTINCT FROM c.department_description
