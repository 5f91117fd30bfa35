-- Visit-constant class and day per labelled visit, with a consistency flag.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
),
d AS (SELECT *, (CASE (CASE lower(trim(weekday)) WHEN 'monday' THEN 'Monday' WHEN 'mon' THEN 'Monday' WHEN 'tuesday' THEN 'Tuesday' WHEN 'tue' THEN 'Tuesday' WHEN 'wednesday' THEN 'Wednesday' WHEN 'wed' THEN 'Wednesday' WHEN 'thursday' THEN 'Thursday' WHEN 'thu' THEN 'Thursday' WHEN 'friday' THEN 'Friday' WHEN 'fri' THEN 'Friday' WHEN 'saturday' THEN 'Saturday' WHEN 'sat' THEN 'Saturday' WHEN 'sunday' THEN 'Sunday' WHEN 'sun' THEN 'Sunday' END) WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3 WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 WHEN 'Sunday' THEN 7 END) AS di FROM lines)
SELECT visit_number, min(trip_type) AS trip_type,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][min(di)] AS weekday,
       coalesce(count(trip_type) = count(*) AND min(trip_type) = max(trip_type)
                AND count(di) = count(*) AND min(di) = max(di), false) AS consistent
FROM d GROUP BY visit_number
