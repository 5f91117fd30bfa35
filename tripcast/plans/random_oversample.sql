-- Every class grown to the largest class's size by draws with replacement.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
),
v AS (SELECT visit_number, min(trip_type) AS trip_type FROM lines GROUP BY visit_number),
sizes AS (SELECT trip_type, count(*) AS n FROM v GROUP BY trip_type),
mx AS (SELECT max(n) AS n_max FROM sizes),
r AS (SELECT *, row_number() OVER (PARTITION BY trip_type ORDER BY visit_number) AS rank FROM v),
draws AS (SELECT s.trip_type, s.n, CAST(j.j AS INTEGER) AS copy FROM sizes s, mx, range(1, mx.n_max - s.n + 1) j(j)),
picked AS (SELECT d.trip_type, d.copy,
                  CAST(floor((CAST(('0x' || substr(md5('42:' || CAST(d.trip_type AS VARCHAR) || ':' || CAST(d.copy AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) * d.n) + 1 AS BIGINT) AS rank
           FROM draws d)
SELECT trip_type, 0 AS copy, visit_number FROM v
UNION ALL
SELECT p.trip_type, p.copy, r.visit_number FROM picked p JOIN r USING (trip_type, rank)
