WITH season_lines AS (
  SELECT player_id, year_id, count(DISTINCT team_id) AS n_teams,
         sum(PA) AS PA, sum(AB) AS AB, sum(H) AS H, sum(HR) AS HR, sum(BB) AS BB, sum(HBP) AS HBP,
         sum(h1B) AS h1B, sum(h2B) AS h2B, sum(h3B) AS h3B
  FROM (SELECT DISTINCT * FROM batting) GROUP BY player_id, year_id),
rated AS (
  SELECT *, CASE WHEN AB = 0 THEN NULL ELSE H / AB END AS AVG,
         CASE WHEN PA = 0 THEN NULL ELSE (H + BB + coalesce(HBP, 0)) / PA END AS OBP,
         CASE WHEN AB = 0 THEN NULL ELSE (h1B + 2 * h2B + 3 * h3B + 4 * HR) / AB END AS SLG
  FROM season_lines),
lines AS (SELECT *, OBP + SLG AS OPS FROM rated),
m AS (SELECT year_id, avg(CASE WHEN PA >= 450 THEN OPS END) AS mp, stddev_pop(CASE WHEN PA >= 450 THEN OPS END) AS sp
      FROM lines GROUP BY year_id),
z AS (SELECT player_id, l.year_id, CASE WHEN sp > 0 THEN (OPS - mp) / sp END AS z
      FROM lines l JOIN m USING (year_id) WHERE PA >= 450)
SELECT player_id, count(*) AS n_qualified, count(*) FILTER (WHERE z >= 2.0) AS n_outstanding, max(z) AS best_z,
       arg_min(year_id, (-z, year_id)) FILTER (WHERE z IS NOT NULL) AS best_year
FROM z GROUP BY player_id
