WITH p AS (SELECT park_id, country_id, try_strptime(beg_date, '%Y-%m-%d')::DATE AS b,
                  coalesce(try_strptime(end_date, '%Y-%m-%d')::DATE, DATE '2026-12-31') AS e FROM parks),
y AS (SELECT park_id, country_id, unnest(range(year(b), year(e) + 1)) AS year FROM p WHERE b IS NOT NULL)
SELECT year::INTEGER AS year, country_id, count(DISTINCT park_id) AS n_parks FROM y GROUP BY ALL
