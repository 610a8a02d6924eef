WITH r AS (SELECT coalesce(lg_id, 'unknown') AS lg_id, (floor(year_id / 10) * 10)::INTEGER AS decade, team_id, HR, H
           FROM (SELECT DISTINCT * FROM batting))
SELECT lg_id, decade, team_id, grouping(lg_id, decade, team_id)::INTEGER AS grouping_id, count(*) AS n_rows,
       sum(HR)::BIGINT AS HR, sum(H)::BIGINT AS H
FROM r GROUP BY CUBE (lg_id, decade, team_id)
