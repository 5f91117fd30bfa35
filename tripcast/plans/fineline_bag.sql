-- Lines per visit and fineline shared by both exports.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
  UNION ALL
  SELECT DISTINCT 'test' AS split, line_id, CAST(NULL AS INTEGER) AS trip_type, visit_number, weekday, upc,
         scan_count, department_description, fineline_number
  FROM scan_test
),
shared AS (SELECT fineline_number FROM lines WHERE fineline_number IS NOT NULL GROUP BY ALL
           HAVING count(DISTINCT split) = 2)
SELECT split, visit_number, fineline_number, count(*) AS lines
FROM lines JOIN shared USING (fineline_number) GROUP BY ALL
