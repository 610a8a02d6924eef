SELECT player_id, 6 AS n_required, count(*) AS n_rows
FROM batting WHERE year_id BETWEEN 1995 AND 2000 GROUP BY player_id HAVING count(DISTINCT year_id) = 6
