-- Finelines under more than one department.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
  UNION ALL
  SELECT DISTINCT 'test' AS split, line_id, CAST(NULL AS INTEGER) AS trip_type, visit_number, weekday, upc,
         scan_count, department_description, fineline_number
  FROM scan_test
),
p AS (SELECT fineline_number, department_description, count(*) AS n FROM lines
      WHERE fineline_number IS NOT NULL AND department_description IS NOT NULL GROUP BY ALL)
SELECT fineline_number, list_sort(list(department_description)) AS departments, CAST(sum(n) AS BIGINT) AS lines
FROM p GROUP BY fineline_number HAVING count(*) > 1
