WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id, event_seq) AS rn FROM game_events) WHERE rn = 1),
f AS (SELECT game_id,
        arg_max(away_score + CASE WHEN inn_home = 0 THEN ev_runs_ct ELSE 0 END, event_seq) AS fa,
        arg_max(home_score + CASE WHEN inn_home = 1 THEN ev_runs_ct ELSE 0 END, event_seq) AS fh
      FROM p WHERE is_end_game = 1 GROUP BY game_id),
s AS (SELECT least(inn, 9)::INTEGER AS inn, inn_home::INTEGER AS inn_home, beg_outs_ct, run1_id IS NOT NULL AS on_1b,
        run2_id IS NOT NULL AS on_2b, run3_id IS NOT NULL AS on_3b,
        greatest(-5, least(5, CASE WHEN inn_home = 1 THEN home_score - away_score ELSE away_score - home_score END))::INTEGER AS lead,
        CASE WHEN inn_home = 1 THEN fh - fa ELSE fa - fh END AS m
      FROM p JOIN f USING (game_id))
SELECT inn, inn_home, beg_outs_ct, on_1b, on_2b, on_3b, lead, count(*) AS n_plays,
       count(*) FILTER (WHERE m > 0) / count(*) AS win_rate, count(*) FILTER (WHERE m < 0) / count(*) AS loss_rate,
       count(*) FILTER (WHERE m = 0) / count(*) AS tie_rate
FROM s GROUP BY ALL
