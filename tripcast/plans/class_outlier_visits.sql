-- Visits lacking the department most widespread in their class.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
),
vc AS (SELECT visit_number, min(trip_type) AS trip_type FROM lines GROUP BY visit_number),
pairs AS (SELECT DISTINCT visit_number, department_description FROM lines WHERE department_description IS NOT NULL),
sup AS (SELECT trip_type, department_description, count(*) AS n FROM pairs JOIN vc USING (visit_number) GROUP BY ALL),
anchor AS (SELECT trip_type, department_description AS anchor, n,
                  row_number() OVER (PARTITION BY trip_type ORDER BY n DESC, department_description) AS r FROM sup),
sizes AS (SELECT trip_type, count(*) AS visits FROM vc GROUP BY trip_type)
SELECT vc.trip_type, vc.visit_number, a.anchor AS anchor_department, a.n / s.visits AS anchor_share
FROM vc JOIN anchor a ON a.trip_type = vc.trip_type AND a.r = 1 JOIN sizes s ON s.trip_type = vc.trip_type
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.visit_number = vc.visit_number AND p.department_description = a.anchor)
