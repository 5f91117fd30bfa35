-- Labelled visits per class and per canonical day, with their share.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
),
n AS (SELECT count(DISTINCT visit_number) AS n FROM lines),
g AS (
  SELECT 'class' AS grouping, trip_type, CAST(NULL AS VARCHAR) AS group_value, count(DISTINCT visit_number) AS visits
  FROM lines GROUP BY trip_type
  UNION ALL
  SELECT 'weekday', CAST(NULL AS INTEGER), (CASE lower(trim(weekday)) WHEN 'monday' THEN 'Monday' WHEN 'mon' THEN 'Monday' WHEN 'tuesday' THEN 'Tuesday' WHEN 'tue' THEN 'Tuesday' WHEN 'wednesday' THEN 'Wednesday' WHEN 'wed' THEN 'Wednesday' WHEN 'thursday' THEN 'Thursday' WHEN 'thu' THEN 'Thursday' WHEN 'friday' THEN 'Friday' WHEN 'fri' THEN 'Friday' WHEN 'saturday' THEN 'Saturday' WHEN 'sat' THEN 'Saturday' WHEN 'sunday' THEN 'Sunday' WHEN 'sun' THEN 'Sunday' END), count(DISTINCT visit_number) FROM lines GROUP BY 3
)
SELECT grouping, trip_type, group_value, visits, visits / n.n AS share FROM g, n
