WITH c AS (
  SELECT player_id, count(*) AS n_stints, count(DISTINCT year_id) AS n_seasons, count(DISTINCT team_id) AS n_teams,
         min(year_id) AS beg_year, max(year_id) AS end_year,
         sum(G) AS G, sum(PA) AS PA, sum(AB) AS AB, sum(HBP) AS HBP, sum(SH) AS SH, sum(BB) AS BB, sum(H) AS H,
         sum(h1B) AS h1B, sum(h2B) AS h2B, sum(h3B) AS h3B, sum(HR) AS HR, sum(R) AS R, sum(RBI) AS RBI
  FROM (SELECT DISTINCT * FROM batting) GROUP BY player_id),
r AS (
  SELECT *, CASE WHEN PA = 0 THEN NULL ELSE (H + BB + coalesce(HBP, 0)) / PA END AS OBP,
         CASE WHEN AB = 0 THEN NULL ELSE (h1B + 2 * h2B + 3 * h3B + 4 * HR) / AB END AS SLG FROM c)
SELECT player_id, n_stints, n_seasons, n_teams, beg_year, end_year, G::BIGINT AS G, PA::BIGINT AS PA, AB::BIGINT AS AB,
       HBP::BIGINT AS HBP, SH::BIGINT AS SH, BB::BIGINT AS BB, H::BIGINT AS H, h1B::BIGINT AS h1B, h2B::BIGINT AS h2B,
       h3B::BIGINT AS h3B, HR::BIGINT AS HR, R::BIGINT AS R, RBI::BIGINT AS RBI, OBP, SLG, OBP + SLG AS OPS
FROM r
