-- Visits and units per calendar day and department.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
  UNION ALL
  SELECT DISTINCT 'test' AS split, line_id, CAST(NULL AS INTEGER) AS trip_type, visit_number, weekday, upc,
         scan_count, department_description, fineline_number
  FROM scan_test
),
v AS (SELECT visit_number, (CASE lower(trim(arg_min(weekday, line_id * 2 + CASE split WHEN 'test' THEN 1 ELSE 0 END))) WHEN 'monday' THEN 'Monday' WHEN 'mon' THEN 'Monday' WHEN 'tuesday' THEN 'Tuesday' WHEN 'tue' THEN 'Tuesday' WHEN 'wednesday' THEN 'Wednesday' WHEN 'wed' THEN 'Wednesday' WHEN 'thursday' THEN 'Thursday' WHEN 'thu' THEN 'Thursday' WHEN 'friday' THEN 'Friday' WHEN 'fri' THEN 'Friday' WHEN 'saturday' THEN 'Saturday' WHEN 'sat' THEN 'Saturday' WHEN 'sunday' THEN 'Sunday' WHEN 'sun' THEN 'Sunday' END) AS weekday FROM lines GROUP BY visit_number),
f AS (SELECT *, CASE WHEN lag(weekday) OVER (ORDER BY visit_number) IS DISTINCT FROM weekday THEN 1 ELSE 0 END AS s
      FROM v WHERE weekday IS NOT NULL),
r AS (SELECT *, sum(s) OVER (ORDER BY visit_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_number FROM f),
d AS (SELECT CAST(run_number AS BIGINT) AS day_number, min(weekday) AS weekday, min(visit_number) AS first_visit FROM r GROUP BY run_number),
visits AS (SELECT v.visit_number, greatest(1, (SELECT count(*) FROM d WHERE d.first_visit <= v.visit_number)) AS day_number FROM v)
SELECT visits.day_number, any_value(d.weekday) AS weekday, department_description, count(DISTINCT visit_number) AS visits,
       CAST(sum(greatest(scan_count, 0)) AS BIGINT) AS purchase, CAST(sum(greatest(-scan_count, 0)) AS BIGINT) AS refund
FROM lines JOIN visits USING (visit_number) LEFT JOIN d USING (day_number) GROUP BY visits.day_number, department_description
