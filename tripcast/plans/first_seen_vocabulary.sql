-- Codes of department, fineline and company values by first labelled line.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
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
long AS (
  SELECT line_id, 'department_description' AS item_field, department_description AS value FROM coded
  UNION ALL SELECT line_id, 'fineline_number', CAST(fineline_number AS VARCHAR) FROM coded
  UNION ALL SELECT line_id, 'company_code', company_code FROM coded
),
first AS (SELECT item_field, value, min(line_id) AS first_line_id FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT item_field, value, first_line_id,
       CAST(row_number() OVER (PARTITION BY item_field ORDER BY first_line_id) - 1 AS INTEGER) AS code
FROM first
