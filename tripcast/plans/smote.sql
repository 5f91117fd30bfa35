-- Synthetic points for the smallest class (brute-force neighbours).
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
sizes AS (SELECT trip_type, count(*) AS n FROM measures GROUP BY trip_type),
minority AS (SELECT trip_type, n FROM sizes ORDER BY n, trip_type LIMIT 1),
params AS (SELECT m.trip_type AS c, m.n AS n_m, (SELECT max(n) FROM sizes) AS n_max, least(2, m.n - 1) AS k FROM minority m),
mem AS (SELECT measures.*, row_number() OVER (ORDER BY visit_number) AS rank
        FROM measures JOIN params ON measures.trip_type = params.c),
nbrs AS (
  SELECT a.visit_number,
         arg_min(b.visit_number, ((a.purchase - b.purchase) ^ 2 + (a.refund - b.refund) ^ 2 + (a.lines - b.lines) ^ 2,
                                  b.visit_number), 2) AS nb
  FROM mem a JOIN mem b ON a.visit_number <> b.visit_number GROUP BY a.visit_number
),
draws AS (SELECT CAST(j AS BIGINT) AS j, (j - 1) % n_m + 1 AS rank, k FROM params, range(1, n_max - n_m + 1) r(j)),
picked AS (
  SELECT d.j, p.visit_number AS parent_visit,
         CASE WHEN d.k = 0 THEN p.visit_number
              ELSE coalesce(n.nb, [])[CAST(floor((CAST(('0x' || substr(md5('42:' || CAST(d.j AS VARCHAR) || ':n'), 1, 8)) AS BIGINT) / 4294967296.0) * d.k) + 1 AS INTEGER)] END AS neighbour_visit,
         (CAST(('0x' || substr(md5('42:' || CAST(d.j AS VARCHAR) || ':g'), 1, 8)) AS BIGINT) / 4294967296.0) AS g
  FROM draws d JOIN mem p ON p.rank = d.rank LEFT JOIN nbrs n ON n.visit_number = p.visit_number
)
SELECT (SELECT c FROM params) AS trip_type, x.j, x.parent_visit, x.neighbour_visit,
       p.purchase + x.g * (q.purchase - p.purchase) AS purchase,
       p.refund + x.g * (q.refund - p.refund) AS refund,
       p.lines + x.g * (q.lines - p.lines) AS lines
FROM picked x JOIN measures p ON p.visit_number = x.parent_visit JOIN measures q ON q.visit_number = x.neighbour_visit
