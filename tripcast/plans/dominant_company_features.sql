-- Units per visit and class of companies at least 60% in that class.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
  UNION ALL
  SELECT DISTINCT 'test' AS split, line_id, CAST(NULL AS INTEGER) AS trip_type, visit_number, weekday, upc,
         scan_count, department_description, fineline_number
  FROM scan_test
),
full_codes AS (
  SELECT *,
         CASE WHEN upc IS NULL OR upc = 0 THEN NULL
              ELSE CAST(abs(upc) AS VARCHAR) || CAST(((-list_sum(list_transform(
                     range(1, length(CAST(abs(upc) AS VARCHAR)) + 1),
                     lambda i: CAST(substr(reverse(CAST(abs(upc) AS VARCHAR)), i, 1) AS INTEGER)
                               * CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END))) % 10 + 10) % 10 AS VARCHAR)
         END AS _full
  FROM lines
),
padded AS (
  SELECT * EXCLUDE (_full), lpad(_full, CAST(greatest(12, length(_full)) AS INTEGER), '0') AS _s FROM full_codes
),
coded AS (
  SELECT * EXCLUDE (_s),
         coalesce(_s, 'missing') AS standard_upc,
         CASE WHEN _s IS NULL THEN 'missing' WHEN length(_s) = 13 THEN substr(_s, 3, 5)
              WHEN starts_with(_s, '000000') THEN substr(_s, 7, 3) ELSE substr(_s, 2, 5) END AS company_code,
         CASE WHEN _s IS NULL THEN 'missing' WHEN length(_s) = 13 THEN substr(_s, 8, 5)
              WHEN starts_with(_s, '000000') THEN substr(_s, 10, 2) ELSE substr(_s, 7, 5) END AS product_code
  FROM padded
),
pc AS (SELECT company_code, trip_type, count(*) AS n FROM coded
       WHERE split = 'train' AND company_code <> 'missing' GROUP BY ALL),
tot AS (SELECT company_code, sum(n) AS n FROM pc GROUP BY ALL),
dom AS (SELECT pc.company_code, pc.trip_type FROM pc JOIN tot USING (company_code) WHERE pc.n / tot.n >= 0.6),
visits AS (SELECT DISTINCT split, visit_number FROM lines),
hits AS (SELECT c.split, c.visit_number, d.trip_type, sum(greatest(c.scan_count, 0)) AS u
         FROM coded c JOIN dom d USING (company_code) GROUP BY ALL),
classes AS (SELECT unnest([3, 4, 5, 6, 7, 8, 9, 12, 14, 15, 18, 19, 20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43, 44, 999]) AS trip_type, unnest(range(1, 39)) AS pos),
grid AS (SELECT * FROM visits CROSS JOIN classes)
SELECT g.split, g.visit_number, list(CAST(coalesce(h.u, 0) AS BIGINT) ORDER BY g.pos) AS units
FROM grid g LEFT JOIN hits h USING (split, visit_number, trip_type)
GROUP BY g.split, g.visit_number
