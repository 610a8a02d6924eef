WITH l AS (SELECT year_id // 10 * 10 AS decade, sum(PA) AS pa,
                  (sum(H) + sum(BB) + coalesce(sum(HBP), 0)) / nullif(sum(PA), 0)
                  + (sum(h1B) + 2 * sum(h2B) + 3 * sum(h3B) + 4 * sum(HR)) / nullif(sum(AB), 0) AS ops
           FROM (SELECT DISTINCT * FROM batting) GROUP BY player_id, year_id, team_id),
     k AS (SELECT * FROM l WHERE pa > 0 AND ops IS NOT NULL),
     m AS (SELECT decade, count(*) AS n, sum(pa)::BIGINT AS weight, sum(pa * ops) / sum(pa) AS mean FROM k GROUP BY 1)
SELECT decade, n AS n_lines, weight, mean, sum(pa * (ops - mean) ** 2) / weight * n / nullif(n - 1, 0) AS variance
FROM k JOIN m USING (decade) GROUP BY decade, n, weight, mean
