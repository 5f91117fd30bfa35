-- Lines whose department and company both occur in both exports (null equals null).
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
sd AS (SELECT department_description FROM coded GROUP BY ALL HAVING count(DISTINCT split) = 2),
sc AS (SELECT company_code FROM coded GROUP BY ALL HAVING count(DISTINCT split) = 2)
SELECT split, line_id, visit_number, department_description, company_code
FROM coded c
WHERE EXISTS (SELECT 1 FROM sd WHERE sd.department_description IS NOT DISTINCT FROM c.department_description)
  AND EXISTS (SELECT 1 FROM sc WHERE sc.company_code IS NOT DISTINCT FROM c.company_code)
