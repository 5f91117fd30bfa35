-- Cross-class mutual nearest pairs; members outside the smallest class (brute force).
WITH lines AS (
  SELECT DISTINCT 'train' AS split, line_id, trip_type, visit_number, weekday, upc, scan_count,
         department_description, fineline_number
  FROM scan_train
),
measures AS (
  SELECT visit_number, min(trip_type) AS trip_type,
         CAST(coalesce(sum(greatest(scan_count, 0)), 0) AS DOUBLE) AS purchase,
         CAST(coalesce(sum(greatest(-scan_count, 0)), 0) AS DOUBLE) AS refund,
         CAST(count(*) AS DOUBLE) AS lines
  FROM lines GROUP BY visit_number
),
nn AS (
  SELECT a.visit_number, any_value(a.trip_type) AS trip_type,
         arg_min(b.visit_number, ((a.purchase - b.purchase) ^ 2 + (a.refund - b.refund) ^ 2 + (a.lines - b.lines) ^ 2,
                                  b.visit_number)) AS nb
  FROM measures a JOIN measures b ON a.visit_number <> b.visit_number
  GROUP BY a.visit_number
),
sizes AS (SELECT trip_type, count(*) AS n FROM measures GROUP BY trip_type),
minority AS (SELECT trip_type FROM sizes ORDER BY n, trip_type LIMIT 1)
SELECT x.visit_number, x.trip_type, y.visit_number AS partner_visit
FROM nn x JOIN nn y ON x.nb = y.visit_number AND y.nb = x.visit_number
WHERE x.trip_type <> y.trip_type AND x.trip_type <> (SELECT trip_type FROM minority)
