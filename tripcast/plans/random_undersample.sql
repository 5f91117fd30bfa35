-- Every class cut to the smallest class's size.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
),
v AS (SELECT visit_number, min(trip_type) AS trip_type, (CAST(('0x' || substr(md5('42:' || CAST(visit_number AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) AS u
      FROM lines GROUP BY visit_number),
r AS (SELECT *, row_number() OVER (PARTITION BY trip_type ORDER BY u, visit_number) AS rank FROM v),
m AS (SELECT min(n) AS n FROM (SELECT count(*) AS n FROM v GROUP BY trip_type))
SELECT visit_number, trip_type FROM r WHERE rank <= (SELECT n FROM m)
