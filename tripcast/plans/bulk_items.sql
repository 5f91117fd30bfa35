-- Items bought in large quantities per line in either export.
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
long AS (SELECT split, trip_type, visit_number, scan_count, greatest(scan_count, 0) AS p, 'department_description' AS item_field, department_description AS item FROM coded
  UNION ALL SELECT split, trip_type, visit_number, scan_count, greatest(scan_count, 0) AS p, 'fineline_number', CAST(fineline_number AS VARCHAR) FROM coded
  UNION ALL SELECT split, trip_type, visit_number, scan_count, greatest(scan_count, 0) AS p, 'company_code', company_code FROM coded
  UNION ALL SELECT split, trip_type, visit_number, scan_count, greatest(scan_count, 0) AS p, 'product_code', product_code FROM coded),
means AS (SELECT item_field, item, avg(p) FILTER (WHERE split = 'train') AS train_mean,
                 avg(p) FILTER (WHERE split = 'test') AS test_mean
          FROM long WHERE item IS NOT NULL GROUP BY ALL),
bulk AS (SELECT * FROM means
         WHERE coalesce(train_mean >= CASE WHEN item_field = 'department_description' THEN 1.3 ELSE 2 END, false)
            OR coalesce(test_mean >= CASE WHEN item_field = 'department_description' THEN 1.3 ELSE 2 END, false)),
staples AS (
  SELECT item_field, trip_type, item, avg(p) AS mean_purchase
  FROM long l
  WHERE split = 'train' AND item IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM bulk b WHERE b.item_field = l.item_field AND b.item = l.item)
  GROUP BY ALL HAVING avg(p) >= 1.0
)
SELECT item_field, item, train_mean, test_mean FROM bulk
