-- Stored type, non-null count and row count per column of each table.
WITH t AS (
  SELECT 'scan_train' AS table_name, count(*) AS n, count(line_id) AS c1, count(trip_type) AS c2,
         count(visit_number) AS c3, count(weekday) AS c4, count(upc) AS c5, count(scan_count) AS c6,
         count(department_description) AS c7, count(fineline_number) AS c8 FROM scan_train
),
s AS (
  SELECT count(*) AS n, count(line_id) AS c1, count(visit_number) AS c3, count(weekday) AS c4, count(upc) AS c5,
         count(scan_count) AS c6, count(department_description) AS c7, count(fineline_number) AS c8 FROM scan_test
),
d AS (SELECT count(*) AS n, count(dept_code) AS c1, count(department_description) AS c2 FROM department_codes),
ts AS (UNPIVOT (SELECT * FROM trip_scores) ON COLUMNS(*) INTO NAME column_name VALUE v),
tsn AS (SELECT count(*) AS n FROM trip_scores)
SELECT 'scan_train' AS table_name, column_name, data_type, non_null, t.n AS row_count
FROM t, (VALUES ('line_id', 'bigint', 1), ('trip_type', 'int', 2), ('visit_number', 'bigint', 3),
                ('weekday', 'string', 4), ('upc', 'bigint', 5), ('scan_count', 'int', 6),
                ('department_description', 'string', 7), ('fineline_number', 'int', 8)) AS c(column_name, data_type, k),
     LATERAL (SELECT [t.c1, t.c2, t.c3, t.c4, t.c5, t.c6, t.c7, t.c8][k] AS non_null)
UNION ALL
SELECT 'scan_test', column_name, data_type, non_null, s.n
FROM s, (VALUES ('line_id', 'bigint', 1), ('visit_number', 'bigint', 2), ('weekday', 'string', 3),
                ('upc', 'bigint', 4), ('scan_count', 'int', 5), ('department_description', 'string', 6),
                ('fineline_number', 'int', 7)) AS c(column_name, data_type, k),
     LATERAL (SELECT [s.c1, s.c3, s.c4, s.c5, s.c6, s.c7, s.c8][k] AS non_null)
UNION ALL
SELECT 'department_codes', column_name, data_type, non_null, d.n
FROM d, (VALUES ('dept_code', 'int', 1), ('department_description', 'string', 2)) AS c(column_name, data_type, k),
     LATERAL (SELECT [d.c1, d.c2][k] AS non_null)
UNION ALL
SELECT 'trip_scores', c.column_name, CASE WHEN c.column_name = 'visit_number' THEN 'bigint' ELSE 'double' END,
       coalesce(x.non_null, 0), tsn.n
FROM (SELECT column_name FROM (DESCRIBE trip_scores)) c
CROSS JOIN tsn
LEFT JOIN (SELECT column_name, count(v) AS non_null FROM ts GROUP BY column_name) x ON x.column_name = c.column_name
