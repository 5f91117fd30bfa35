-- Reproducible 60/20/20 split of labelled visits.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
),
v AS (SELECT visit_number, min(trip_type) AS trip_type, (CAST(('0x' || substr(md5('42:' || CAST(visit_number AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) AS u
      FROM lines GROUP BY visit_number)
SELECT visit_number, trip_type,
       CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validation' ELSE 'holdout' END AS part
FROM v
