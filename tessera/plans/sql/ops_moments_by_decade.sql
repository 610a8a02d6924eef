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
v AS (SELECT (floor(year_id / 10) * 10)::INTEGER AS decade, OPS AS x FROM lines WHERE PA >= 450 AND OPS IS NOT NULL),
m AS (SELECT decade, count(*) AS n, avg(x) AS mean FROM v GROUP BY decade),
c AS (SELECT decade, avg(power(x - mean, 2)) AS m2, avg(power(x - mean, 3)) AS m3, avg(power(x - mean, 4)) AS m4,
             sum(power(x - mean, 2)) AS ss FROM v JOIN m USING (decade) GROUP BY decade)
SELECT decade, n, mean, m2 AS var_pop, CASE WHEN n >= 2 THEN ss / (n - 1) END AS var_samp,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness, CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM m JOIN c USING (decade)
