-- Clean lines of both exports: canonical day, barcode 0 as null, invalid lines and visits left out.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
  UNION ALL
  SELECT DISTINCT 'test' AS split, line_id, CAST(NULL AS INTEGER) AS trip_type, visit_number, weekday, upc,
         scan_count, department_description, fineline_number
  FROM scan_test
),
c AS (
  SELECT split, line_id, trip_type, visit_number, (CASE lower(trim(weekday)) WHEN 'monday' THEN 'Monday' WHEN 'mon' THEN 'Monday' WHEN 'tuesday' THEN 'Tuesday' WHEN 'tue' THEN 'Tuesday' WHEN 'wednesday' THEN 'Wednesday' WHEN 'wed' THEN 'Wednesday' WHEN 'thursday' THEN 'Thursday' WHEN 'thu' THEN 'Thursday' WHEN 'friday' THEN 'Friday' WHEN 'fri' THEN 'Friday' WHEN 'saturday' THEN 'Saturday' WHEN 'sat' THEN 'Saturday' WHEN 'sunday' THEN 'Sunday' WHEN 'sun' THEN 'Sunday' END) AS weekday,
         CASE WHEN upc = 0 THEN NULL ELSE upc END AS upc, scan_count, department_description, fineline_number
  FROM lines
),
valid AS (
  SELECT * FROM c WHERE visit_number IS NOT NULL AND scan_count IS NOT NULL AND weekday IS NOT NULL
    AND (split = 'test' OR trip_type IN (3, 4, 5, 6, 7, 8, 9, 12, 14, 15, 18, 19, 20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43, 44, 999))
),
bad AS (SELECT split, visit_number FROM valid GROUP BY ALL
        HAVING min(trip_type) <> max(trip_type) OR min(weekday) <> max(weekday))
SELECT split, line_id, trip_type, visit_number, weekday, upc, scan_count, department_description, fineline_number
FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.split = v.split AND b.visit_number = v.visit_number)
