WITH b AS (SELECT player_id, count(*) AS n FROM batting GROUP BY player_id)
SELECT coalesce(p.player_id, b.player_id) AS player_id, p.player_id IS NOT NULL AS in_people, b.player_id IS NOT NULL AS in_batting,
       coalesce(b.n, 0) AS n_batting_rows,
       CASE WHEN p.player_id IS NOT NULL AND b.player_id IS NOT NULL THEN 'both'
            WHEN p.player_id IS NOT NULL THEN 'people_only' ELSE 'batting_only' END AS status
FROM people p FULL JOIN b ON p.player_id = b.player_id
