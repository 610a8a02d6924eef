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
cand AS (
  SELECT year_id, 'HR' AS stat, player_id, HR::DOUBLE AS value FROM lines
  UNION ALL SELECT year_id, 'H', player_id, H::DOUBLE FROM lines
  UNION ALL SELECT year_id, 'OPS', player_id, OPS FROM lines WHERE PA >= 450 AND OPS IS NOT NULL)
SELECT year_id, stat, player_id, value FROM (
  SELECT *, row_number() OVER (PARTITION BY year_id, stat ORDER BY value DESC, player_id) AS rn FROM cand
  WHERE value IS NOT NULL) WHERE rn = 1
