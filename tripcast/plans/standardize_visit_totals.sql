-- Labelled visit totals standardized by mean and population deviation.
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
s AS (SELECT avg(purchase) AS mp, stddev_pop(purchase) AS sp, avg(refund) AS mr, stddev_pop(refund) AS sr,
             avg(lines) AS ml, stddev_pop(lines) AS sl FROM measures)
SELECT visit_number,
       CASE WHEN sp = 0 OR sp IS NULL THEN 0.0 ELSE (purchase - mp) / sp END AS z_purchase,
       CASE WHEN sr = 0 OR sr IS NULL THEN 0.0 ELSE (refund - mr) / sr END AS z_refund,
       CASE WHEN sl = 0 OR sl IS NULL THEN 0.0 ELSE (lines - ml) / sl END AS z_lines
FROM measures, s
