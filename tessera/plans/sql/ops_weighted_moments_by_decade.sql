WITH season_lines AS (
  SELECT player_id, year_id, sum(PA) AS PA, sum(AB) AS AB, sum(H) AS H, sum(HR) AS HR, sum(BB) AS BB, sum(HBP) AS HBP,
         sum(h1B) AS h1B, sum(h2B) AS h2B, sum(h3B) AS h3B
  FROM (SELECT DISTINCT * FROM batting) GROUP BY player_id, year_id),
r AS (SELECT *, CASE WHEN PA = 0 THEN NULL ELSE (H + BB + coalesce(HBP, 0)) / PA END
                + CASE WHEN AB = 0 THEN NULL ELSE (h1B + 2 * h2B + 3 * h3B + 4 * HR) / AB END AS OPS FROM season_lines),
v AS (SELECT (floor(year_id / 10) * 10)::INTEGER AS decade, year_id, PA::DOUBLE AS w, OPS AS x FROM r
      WHERE PA >= 450 AND OPS IS NOT NULL),
m AS (SELECT decade, sum(w * x) / sum(w) AS w_mean FROM v GROUP BY decade)
SELECT decade, count(*) AS n, count(DISTINCT year_id) AS n_parts, sum(w) AS weight, any_value(w_mean) AS w_mean,
       sum(w * (x - w_mean) * (x - w_mean)) / sum(w) AS w_var
FROM v JOIN m USING (decade) GROUP BY decade
