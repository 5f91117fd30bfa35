-- Class by department grid of line counts, empty cells null.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
),
classes AS (SELECT DISTINCT trip_type FROM lines),
depts AS (SELECT DISTINCT department_description FROM lines WHERE department_description IS NOT NULL),
counts AS (SELECT trip_type, department_description, count(*) AS lines FROM lines
           WHERE department_description IS NOT NULL GROUP BY ALL)
SELECT c.trip_type, d.department_description, n.lines
FROM classes c CROSS JOIN depts d
LEFT JOIN counts n ON n.trip_type IS NOT DISTINCT FROM c.trip_type AND n.department_description = d.department_description
