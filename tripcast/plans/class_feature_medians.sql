-- Exact median of visit purchase, refund and lines per class.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
),
measures AS (
  SELECT visit_number, min(trip_type) AS trip_type,
         CAST(coalesce(sum(greatest(scan_count, 0)), 0) AS BIGINT) AS purchase,
         CAST(coalesce(sum(greatest(-scan_count, 0)), 0) AS BIGINT) AS refund,
         count(*) AS lines
  FROM lines GROUP BY visit_number
),
long AS (
  SELECT trip_type, 'purchase' AS measure, CAST(purchase AS DOUBLE) AS v FROM measures
  UNION ALL SELECT trip_type, 'refund', CAST(refund AS DOUBLE) FROM measures
  UNION ALL SELECT trip_type, 'lines', CAST(lines AS DOUBLE) FROM measures
)
SELECT trip_type, measure, median(v) AS median FROM long GROUP BY ALL
