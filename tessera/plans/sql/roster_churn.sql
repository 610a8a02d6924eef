WITH r AS (SELECT DISTINCT team_id, year_id, player_id FROM batting),
s AS (SELECT team_id, year_id, count(*) AS n FROM r GROUP BY ALL)
SELECT a.team_id, a.year_id,
       (SELECT count(*) FROM r x JOIN r y ON x.player_id = y.player_id AND x.team_id = y.team_id
        WHERE x.team_id = a.team_id AND x.year_id = a.year_id AND y.year_id = a.year_id + 1)::BIGINT AS stayed,
       (a.n - (SELECT count(*) FROM r x JOIN r y ON x.player_id = y.player_id AND x.team_id = y.team_id
        WHERE x.team_id = a.team_id AND x.year_id = a.year_id AND y.year_id = a.year_id + 1))::BIGINT AS "left",
       (b.n - (SELECT count(*) FROM r x JOIN r y ON x.player_id = y.player_id AND x.team_id = y.team_id
        WHERE x.team_id = a.team_id AND x.year_id = a.year_id AND y.year_id = a.year_id + 1))::BIGINT AS arrived
FROM s a JOIN s b ON a.team_id = b.team_id AND b.year_id = a.year_id + 1
