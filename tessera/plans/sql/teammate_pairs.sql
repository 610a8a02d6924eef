WITH r AS (SELECT DISTINCT team_id, year_id, player_id FROM batting)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS n_seasons,
       min(a.year_id) AS first_year, max(a.year_id) AS last_year
FROM r a JOIN r b ON a.team_id = b.team_id AND a.year_id = b.year_id AND a.player_id < b.player_id
GROUP BY ALL
