WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id, event_seq) AS rn FROM game_events) WHERE rn = 1),
pl AS (SELECT game_id, sum(CASE WHEN inn_home = 0 THEN ev_runs_ct ELSE 0 END)::BIGINT AS play_away_runs,
              sum(CASE WHEN inn_home = 1 THEN ev_runs_ct ELSE 0 END)::BIGINT AS play_home_runs FROM p GROUP BY game_id)
SELECT coalesce(g.game_id, pl.game_id) AS game_id, g.away_runs_ct AS box_away_runs, g.home_runs_ct AS box_home_runs,
       play_away_runs, play_home_runs
FROM games g FULL JOIN pl ON g.game_id = pl.game_id
WHERE g.away_runs_ct IS NULL OR g.home_runs_ct IS NULL OR play_away_runs IS NULL OR play_home_runs IS NULL
   OR g.away_runs_ct <> play_away_runs OR g.home_runs_ct <> play_home_runs
