WITH c AS (SELECT player_id, sum(H)::BIGINT AS H, sum(AB)::BIGINT AS AB FROM (SELECT DISTINCT * FROM batting) GROUP BY player_id),
p AS (SELECT *, H / AB AS p, AB::DOUBLE AS n FROM c WHERE AB > 0)
SELECT player_id, H, AB, p AS avg,
       (p + 1.96 * 1.96 / (2 * n)) / (1 + 1.96 * 1.96 / n) - 1.96 * sqrt(p * (1 - p) / n + 1.96 * 1.96 / (4 * n * n)) / (1 + 1.96 * 1.96 / n) AS lower,
       (p + 1.96 * 1.96 / (2 * n)) / (1 + 1.96 * 1.96 / n) + 1.96 * sqrt(p * (1 - p) / n + 1.96 * 1.96 / (4 * n * n)) / (1 + 1.96 * 1.96 / n) AS upper
FROM p
