-- Quartiles, whiskers and outliers of visit purchase and refund per class.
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
long AS (SELECT trip_type, 'purchase' AS measure, purchase AS v FROM measures
         UNION ALL SELECT trip_type, 'refund', refund FROM measures),
s AS (SELECT trip_type, measure, count(*) AS visits, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM long GROUP BY ALL),
w AS (SELECT l.trip_type, l.measure,
             min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
             max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
             count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
      FROM long l JOIN s USING (trip_type, measure) GROUP BY ALL)
SELECT trip_type, measure, visits, q1, median, q3, CAST(lower_whisker AS BIGINT) AS lower_whisker,
       CAST(upper_whisker AS BIGINT) AS upper_whisker, outliers
FROM s JOIN w USING (trip_type, measure)
