-- Lines per visit over department, fineline and company together.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, visit_number, upc, department_description, fineline_number FROM scan_train
  UNION ALL
  SELECT DISTINCT 'test' AS split, line_id, visit_number, upc, department_description, fineline_number FROM scan_test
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
padded AS (SELECT * EXCLUDE (_full), lpad(_full, CAST(greatest(12, length(_full)) AS INTEGER), '0') AS _s FROM full_codes),
coded AS (
  SELECT *, CASE WHEN _s IS NULL THEN 'missing' WHEN length(_s) = 13 THEN substr(_s, 3, 5)
                 WHEN starts_with(_s, '000000') THEN substr(_s, 7, 3) ELSE substr(_s, 2, 5) END AS company_code
  FROM padded
),
long AS (
  SELECT split, visit_number, 'department' AS item_field, coalesce(department_description, 'MISSING') AS value FROM coded
  UNION ALL SELECT split, visit_number, 'fineline', coalesce(CAST(fineline_number AS VARCHAR), 'MISSING') FROM coded
  UNION ALL SELECT split, visit_number, 'company', company_code FROM coded
)
SELECT split, visit_number, item_field, value, count(*) AS lines FROM long GROUP BY ALL
