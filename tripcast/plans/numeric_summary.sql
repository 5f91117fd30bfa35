-- Count, mean, sample deviation, extremes and exact quartiles per split and numeric column.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
  UNION ALL
  SELECT DISTINCT 'test' AS split, line_id, CAST(NULL AS INTEGER) AS trip_type, visit_number, weekday, upc,
         scan_count, department_description, fineline_number
  FROM scan_test
),
long AS (
  SELECT split, 'trip_type' AS column_name, CAST(trip_type AS DOUBLE) AS v FROM lines WHERE split = 'train'
  UNION ALL SELECT split, 'upc', CAST(upc AS DOUBLE) FROM lines
  UNION ALL SELECT split, 'scan_count', CAST(scan_count AS DOUBLE) FROM lines
  UNION ALL SELECT split, 'fineline_number', CAST(fineline_number AS DOUBLE) FROM lines
)
SELECT split, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long GROUP BY ALL
