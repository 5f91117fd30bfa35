-- Distinct values (null counted once) and nulls per split and raw column.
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
  SELECT split, 'trip_type' AS column_name, CAST(trip_type AS VARCHAR) AS value FROM lines WHERE split = 'train'
  UNION ALL SELECT split, 'visit_number', CAST(visit_number AS VARCHAR) FROM lines
  UNION ALL SELECT split, 'weekday', weekday FROM lines
  UNION ALL SELECT split, 'upc', CAST(upc AS VARCHAR) FROM lines
  UNION ALL SELECT split, 'scan_count', CAST(scan_count AS VARCHAR) FROM lines
  UNION ALL SELECT split, 'department_description', department_description FROM lines
  UNION ALL SELECT split, 'fineline_number', CAST(fineline_number AS VARCHAR) FROM lines
)
SELECT split, column_name,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nulls
FROM long GROUP BY ALL
