-- Visits per bin of units bought, with density.
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
  UNION ALL
  SELECT DISTINCT 'test' AS split, line_id, CAST(NULL AS INTEGER) AS trip_type, visit_number, weekday, upc,
         scan_count, department_description, fineline_number
  FROM scan_test
),
u AS (SELECT split, visit_number, coalesce(sum(greatest(scan_count, 0)), 0) AS units FROM lines GROUP BY ALL),
b AS (SELECT split, CAST(least(floor(units / 5) + 1, 21) AS INTEGER) AS bin FROM u),
c AS (SELECT split, bin, count(*) AS visits FROM b GROUP BY ALL),
t AS (SELECT split, sum(visits) AS total FROM c GROUP BY split),
grid AS (SELECT s.split, CAST(g.bin AS INTEGER) AS bin FROM (VALUES ('train'), ('test')) s(split),
         range(1, 22) g(bin))
SELECT grid.split, grid.bin, CAST((grid.bin - 1) * 5 AS INTEGER) AS lower, CAST(coalesce(c.visits, 0) AS BIGINT) AS visits,
       CASE WHEN grid.bin <= 20 THEN coalesce(c.visits, 0) / (t.total * 5) END AS density
FROM grid LEFT JOIN c USING (split, bin) LEFT JOIN t USING (split)
