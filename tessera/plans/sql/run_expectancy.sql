WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id, event_seq) AS rn FROM game_events) WHERE rn = 1),
h AS (SELECT game_id, inn, inn_home FROM p GROUP BY ALL
      HAVING bool_or(is_end_inn = 1 AND beg_outs_ct + ev_outs_ct = 3)),
r AS (SELECT p.*, sum(ev_runs_ct) OVER (PARTITION BY p.game_id, p.inn, p.inn_home ORDER BY event_seq DESC
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rte
      FROM p JOIN h USING (game_id, inn, inn_home))
SELECT beg_outs_ct, run1_id IS NOT NULL AS on_1b, run2_id IS NOT NULL AS on_2b, run3_id IS NOT NULL AS on_3b,
       count(*) AS n_plays, avg(rte) AS mean_runs
FROM r GROUP BY ALL
