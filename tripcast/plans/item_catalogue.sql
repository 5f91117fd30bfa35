-- One row per barcode: codes, usual department and fineline, reach and sales.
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
sold AS (SELECT * FROM coded WHERE upc <> 0),
dept AS (SELECT upc, department_description, count(*) AS n FROM sold WHERE department_description IS NOT NULL GROUP BY ALL),
fine AS (SELECT upc, fineline_number, count(*) AS n FROM sold WHERE fineline_number IS NOT NULL GROUP BY ALL),
d AS (SELECT upc, first(department_description ORDER BY n DESC, department_description) AS department_description, count(*) AS departments FROM dept GROUP BY upc),
f AS (SELECT upc, first(fineline_number ORDER BY n DESC, fineline_number) AS fineline_number, count(*) AS finelines FROM fine GROUP BY upc)
SELECT upc, min(standard_upc) AS standard_upc, min(company_code) AS company_code, min(product_code) AS product_code,
       any_value(d.department_description) AS department_description, any_value(f.fineline_number) AS fineline_number,
       coalesce(any_value(departments), 0) AS departments, coalesce(any_value(finelines), 0) AS finelines, count(*) AS lines,
       count(DISTINCT visit_number) AS visits, CAST(sum(greatest(scan_count, 0)) AS BIGINT) AS purchase,
       CAST(sum(greatest(-scan_count, 0)) AS BIGINT) AS refund
FROM sold LEFT JOIN d USING (upc) LEFT JOIN f USING (upc) GROUP BY upc
