-- Mean class rate of each visit's finelines, per class.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
  UNION ALL
  SELECT DISTINCT 'test' AS split, line_id, CAST(NULL AS INTEGER) AS trip_type, visit_number, weekday, upc,
         scan_count, department_description, fineline_number
  FROM scan_test
),
tr AS (SELECT fineline_number, trip_type, count(*) AS n FROM lines
       WHERE split = 'train' AND fineline_number IS NOT NULL GROUP BY ALL),
tot AS (SELECT fineline_number, sum(n) AS n FROM tr GROUP BY ALL),
classes AS (SELECT unnest([3, 4, 5, 6, 7, 8, 9, 12, 14, 15, 18, 19, 20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43, 44, 999]) AS trip_type, unnest(range(1, 39)) AS pos),
rate AS (SELECT tot.fineline_number, c.trip_type, c.pos, coalesce(tr.n, 0) / tot.n AS r
         FROM tot CROSS JOIN classes c LEFT JOIN tr ON tr.fineline_number = tot.fineline_number AND tr.trip_type = c.trip_type),
visits AS (SELECT DISTINCT split, visit_number FROM lines),
seen AS (SELECT l.split, l.visit_number, count(*) AS k FROM lines l JOIN tot USING (fineline_number) GROUP BY ALL),
sums AS (SELECT l.split, l.visit_number, r.pos, sum(r.r) AS s
         FROM lines l JOIN rate r USING (fineline_number) GROUP BY ALL),
grid AS (SELECT * FROM visits CROSS JOIN classes)
SELECT g.split, g.visit_number, list(coalesce(s.s / seen.k, 0.0) ORDER BY g.pos) AS rates
FROM grid g LEFT JOIN seen USING (split, visit_number) LEFT JOIN sums s USING (split, visit_number, pos)
GROUP BY g.split, g.visit_number
