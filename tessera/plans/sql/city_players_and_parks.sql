WITH p AS (SELECT birth_city AS city, count(*) AS n FROM people GROUP BY 1),
     k AS (SELECT city, list(park_id ORDER BY park_id) AS ids, sum(n_games)::BIGINT AS games FROM parks GROUP BY 1)
SELECT coalesce(p.city, k.city) AS city, coalesce(n, 0) AS n_players, coalesce(ids, []) AS park_ids, games AS n_games,
       CASE WHEN ids IS NULL THEN 'players_only' WHEN n IS NULL THEN 'parks_only' ELSE 'both' END AS membership
FROM p FULL JOIN k ON p.city IS NOT DISTINCT FROM k.city
