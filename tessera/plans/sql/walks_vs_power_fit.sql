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
v AS (SELECT (floor(year_id / 10) * 10)::INTEGER AS decade, BB / PA AS x, HR / PA AS y FROM lines WHERE PA >= 200)
SELECT decade, count(*) AS n, covar_samp(y, x) AS covar_samp,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS corr,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_intercept(y, x) END AS intercept
FROM v GROUP BY decade
