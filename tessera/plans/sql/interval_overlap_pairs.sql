WITH p AS (SELECT park_id, city, state_id, try_cast(beg_date AS DATE) AS b, try_cast(coalesce(end_date, '2026-12-31') AS DATE) AS e FROM parks)
SELECT x.park_id AS park_a, y.park_id AS park_b, x.city, x.state_id, greatest(x.b, y.b) AS overlap_beg, least(x.e, y.e) AS overlap_end,
       date_diff('day', greatest(x.b, y.b), least(x.e, y.e)) + 1 AS n_days
FROM p x JOIN p y ON x.city = y.city AND x.state_id IS NOT DISTINCT FROM y.state_id AND x.park_id < y.park_id
WHERE x.b <= x.e AND y.b <= y.e AND x.b <= y.e AND y.b <= x.e
