WITH r AS (SELECT DISTINCT player_id, team_id, year_id FROM batting),
i AS (SELECT *, year_id - row_number() OVER (PARTITION BY player_id, team_id ORDER BY year_id) AS isl FROM r)
SELECT player_id, team_id, min(year_id) AS beg_year, max(year_id) AS end_year, (max(year_id) - min(year_id) + 1)::INTEGER AS n_years
FROM i GROUP BY player_id, team_id, isl
