WITH b AS (SELECT DISTINCT * FROM batting),
     e AS (SELECT *, CASE WHEN age <= 21 THEN 'young' WHEN age <= 29 THEN 'prime' WHEN age >= 30 THEN 'older' END AS epoch FROM b),
     r AS (SELECT player_id, epoch, year_id, PA, AB, H + BB + coalesce(HBP, 0) AS ob, h1B + 2 * h2B + 3 * h3B + 4 * HR AS tb FROM e),
     s AS (SELECT player_id, epoch, count(DISTINCT year_id) AS n, sum(PA) AS pa,
                  sum(ob) / nullif(sum(PA), 0) + sum(tb) / nullif(sum(AB), 0) AS ops FROM r GROUP BY 1, 2),
     c AS (SELECT player_id, min(year_id) AS beg_year, max(year_id) AS end_year, count(DISTINCT year_id) AS n_seasons,
                  sum(ob) / nullif(sum(PA), 0) + sum(tb) / nullif(sum(AB), 0) AS ops FROM r GROUP BY 1)
SELECT c.player_id, beg_year, end_year, n_seasons, coalesce(y.n, 0) AS n_young, coalesce(p.n, 0) AS n_prime, coalesce(o.n, 0) AS n_older,
       c.ops AS OPS_all, CASE WHEN y.pa >= 700 THEN y.ops END AS OPS_young, CASE WHEN p.pa >= 700 THEN p.ops END AS OPS_prime,
       CASE WHEN o.pa >= 700 THEN o.ops END AS OPS_older
FROM c LEFT JOIN s y ON y.player_id = c.player_id AND y.epoch = 'young'
       LEFT JOIN s p ON p.player_id = c.player_id AND p.epoch = 'prime'
       LEFT JOIN s o ON o.player_id = c.player_id AND o.epoch = 'older'
