WITH r AS (SELECT DISTINCT * FROM batting),
k AS (SELECT player_id, year_id, team_id, player_id || '|' || year_id || '|' || team_id AS key FROM r),
u AS (SELECT *, ((('0x' || substr(md5('42:' || key), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0 AS u FROM k)
SELECT row_number() OVER (ORDER BY u, key)::INTEGER AS pos, player_id, year_id, team_id, u FROM u
ORDER BY u, key LIMIT 500
