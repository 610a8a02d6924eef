WITH p AS (SELECT team_id, year_id, player_id, sum(HR) AS HR FROM (SELECT DISTINCT * FROM batting) GROUP BY ALL)
SELECT team_id, year_id, count(*) AS n_players, string_agg(player_id, ',' ORDER BY player_id) AS players,
       coalesce(string_agg(player_id || ':' || HR, ';' ORDER BY HR DESC, player_id) FILTER (WHERE HR > 0), '') AS hr_list
FROM p GROUP BY team_id, year_id
