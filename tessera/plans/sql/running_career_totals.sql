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
lines AS (SELECT *, OBP + SLG AS OPS FROM rated)
SELECT player_id, year_id, row_number() OVER w::INTEGER AS season_no, HR::BIGINT AS HR,
       sum(PA) OVER (w ROWS UNBOUNDED PRECEDING)::BIGINT AS cum_PA, sum(H) OVER (w ROWS UNBOUNDED PRECEDING)::BIGINT AS cum_H,
       sum(HR) OVER (w ROWS UNBOUNDED PRECEDING)::BIGINT AS cum_HR, (lead(HR) OVER w)::BIGINT AS next_HR,
       (HR - lag(HR) OVER w)::BIGINT AS hr_change
FROM lines WINDOW w AS (PARTITION BY player_id ORDER BY year_id)
