WITH y AS (SELECT DISTINCT player_id, year_id FROM batting),
s AS (SELECT player_id, min(year_id) AS b, max(year_id) AS e FROM y GROUP BY player_id),
g AS (SELECT player_id, unnest(range(b + 1, e)) AS year_id FROM s WHERE e - b >= 2)
SELECT player_id, year_id::INTEGER AS year_id FROM g ANTI JOIN y USING (player_id, year_id)
