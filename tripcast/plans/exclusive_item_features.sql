-- Net units per visit of each item bought in exactly one class.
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
long AS (
  SELECT split, visit_number, scan_count, trip_type, 'company_code' AS item_field, company_code AS item FROM coded
  UNION ALL SELECT split, visit_number, scan_count, trip_type, 'fineline_number', CAST(fineline_number AS VARCHAR) FROM coded
  UNION ALL SELECT split, visit_number, scan_count, trip_type, 'product_code', product_code FROM coded
),
excl AS (SELECT item_field, item, min(trip_type) AS exclusive_class FROM long
         WHERE split = 'train' AND item IS NOT NULL GROUP BY ALL HAVING min(trip_type) = max(trip_type))
SELECT l.split, l.visit_number, l.item_field, l.item, e.exclusive_class,
       CAST(coalesce(sum(l.scan_count), 0) AS BIGINT) AS net_units
FROM long l JOIN excl e USING (item_field, item) GROUP BY ALL
