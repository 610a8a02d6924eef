WITH c AS (SELECT player_id, sum(H)::BIGINT AS H, sum(AB)::BIGINT AS AB FROM (SELECT DISTINCT * FROM batting) GROUP BY player_id HAVING sum(AB) > 0),
pr AS (SELECT sum(H) / sum(AB) AS prior FROM c)
SELECT player_id, H, AB, prior, (H + 300 * prior) / (AB + 300) AS smoothed FROM c, pr
