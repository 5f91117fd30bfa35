-- Null cells and lines with a null per split.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
  UNION ALL
  SELECT DISTINCT 'test' AS split, line_id, CAST(NULL AS INTEGER) AS trip_type, visit_number, weekday, upc,
         scan_count, department_description, fineline_number
  FROM scan_test
),
k AS (
  SELECT split, (line_id IS NULL)::INT + (CASE WHEN split = 'train' THEN (trip_type IS NULL)::INT ELSE 0 END)
         + (visit_number IS NULL)::INT + (weekday IS NULL)::INT + (upc IS NULL)::INT + (scan_count IS NULL)::INT
         + (department_description IS NULL)::INT + (fineline_number IS NULL)::INT AS k
  FROM lines
)
SELECT split, count(*) AS lines, CAST(sum(k) AS BIGINT) AS null_cells, count(*) FILTER (WHERE k > 0) AS rows_with_null
FROM k GROUP BY split
