-- Class-balanced assignment of labelled visits to five folds.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
),
v AS (SELECT visit_number, min(trip_type) AS trip_type, (CAST(('0x' || substr(md5('42:' || CAST(visit_number AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) AS u
      FROM lines GROUP BY visit_number)
SELECT visit_number, trip_type,
       CAST((row_number() OVER (PARTITION BY trip_type ORDER BY u, visit_number) - 1) % 5 AS INTEGER) AS fold
FROM v
