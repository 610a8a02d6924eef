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
v AS (SELECT (floor(year_id / 10) * 10)::INTEGER AS decade, OPS FROM lines WHERE PA >= 450 AND OPS IS NOT NULL),
c AS (SELECT decade, OPS, row_number() OVER (PARTITION BY decade ORDER BY OPS) AS i, count(*) OVER (PARTITION BY decade) AS n FROM v)
SELECT decade, any_value(n) AS n, min(OPS) FILTER (WHERE 4 * i >= n) AS q25, min(OPS) FILTER (WHERE 2 * i >= n) AS q50,
       min(OPS) FILTER (WHERE 4 * i >= 3 * n) AS q75
FROM c GROUP BY decade
