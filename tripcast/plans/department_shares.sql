-- Units and visit share per department, for purchases and refunds.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
  UNION ALL
  SELECT DISTINCT 'test' AS split, line_id, CAST(NULL AS INTEGER) AS trip_type, visit_number, weekday, upc,
         scan_count, department_description, fineline_number
  FROM scan_test
),
d AS (SELECT split, visit_number, department_description,
             CAST(coalesce(sum(greatest(scan_count, 0)), 0) AS BIGINT) AS purchase,
             CAST(coalesce(sum(greatest(-scan_count, 0)), 0) AS BIGINT) AS refund
      FROM lines WHERE department_description IS NOT NULL GROUP BY ALL),
long AS (SELECT split, visit_number, 'purchase' AS measure, department_description, purchase AS units FROM d
         UNION ALL SELECT split, visit_number, 'refund', department_description, refund FROM d)
SELECT split, visit_number, measure, department_description, units,
       CASE WHEN sum(units) OVER w = 0 THEN 0.0 ELSE units / sum(units) OVER w END AS share
FROM long WINDOW w AS (PARTITION BY split, visit_number, measure)
