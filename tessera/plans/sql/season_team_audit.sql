WITH g AS (SELECT DISTINCT year_id, home_team_id AS t FROM games UNION SELECT DISTINCT year_id, away_team_id FROM games),
     b AS (SELECT DISTINCT year_id, team_id AS t FROM batting),
     y AS (SELECT year_id FROM games UNION SELECT year_id FROM batting),
     sides AS (SELECT y.year_id,
       coalesce((SELECT list(t ORDER BY t) FROM (SELECT t FROM g WHERE g.year_id = y.year_id EXCEPT SELECT t FROM b WHERE b.year_id = y.year_id)), []) AS games_only,
       coalesce((SELECT list(t ORDER BY t) FROM (SELECT t FROM b WHERE b.year_id = y.year_id EXCEPT SELECT t FROM g WHERE g.year_id = y.year_id)), []) AS batting_only
       FROM y)
SELECT year_id, len(games_only) = 0 AND len(batting_only) = 0 AS is_equal, games_only, batting_only FROM sides
