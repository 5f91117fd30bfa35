-- Visit counts by binned measure pairs per class.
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
  SELECT trip_type, 'purchase_refund' AS pair, least(purchase, 20) AS x, least(refund, 20) AS y FROM measures
  UNION ALL SELECT trip_type, 'purchase_lines', least(purchase, 20), least(lines, 20) FROM measures
  UNION ALL SELECT trip_type, 'refund_lines', least(refund, 20), least(lines, 20) FROM measures
)
SELECT trip_type, pair, CAST(x AS INTEGER) AS x_bin, CAST(y AS INTEGER) AS y_bin, count(*) AS visits
FROM long GROUP BY ALL
