-- 0/1 incidence of departments by class and by visit.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
),
depts AS (SELECT DISTINCT department_description FROM lines WHERE department_description IS NOT NULL),
rows_ AS (SELECT DISTINCT 'class' AS grid, CAST(trip_type AS BIGINT) AS row_key FROM lines
          UNION ALL SELECT DISTINCT 'visit', visit_number FROM lines),
present AS (SELECT DISTINCT 'class' AS grid, CAST(trip_type AS BIGINT) AS row_key, department_description FROM lines
            UNION ALL SELECT DISTINCT 'visit', visit_number, department_description FROM lines)
SELECT r.grid, r.row_key, d.department_description,
       CAST(CASE WHEN p.row_key IS NULL THEN 0 ELSE 1 END AS INTEGER) AS present
FROM rows_ r CROSS JOIN depts d
LEFT JOIN present p ON p.grid = r.grid AND p.row_key IS NOT DISTINCT FROM r.row_key
                   AND p.department_description = d.department_description
