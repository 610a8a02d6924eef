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
q AS (SELECT * FROM lines WHERE PA >= 100 AND OPS IS NOT NULL),
m AS (SELECT year_id, avg(OPS) AS year_mean FROM q GROUP BY year_id),
r AS (SELECT player_id, q.year_id, OPS, year_mean, OPS / year_mean AS relative_ops FROM q JOIN m USING (year_id))
SELECT player_id, year_id, OPS, year_mean, relative_ops FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY relative_ops DESC, year_id) AS rn FROM r) WHERE rn = 1
