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
c AS (SELECT (floor(HR / 5) * 5)::BIGINT AS bin, count(*) AS n FROM lines GROUP BY ALL),
t AS (SELECT sum(n) AS total, max(bin) AS hi FROM c),
d AS (SELECT unnest(range(0, hi + 1, 5))::BIGINT AS bin, total FROM t)
SELECT d.bin, coalesce(n, 0)::BIGINT AS n_seasons, coalesce(n, 0) / total AS share FROM d LEFT JOIN c USING (bin)
