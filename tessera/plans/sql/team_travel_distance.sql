WITH tg AS (SELECT home_team_id AS team_id, year_id, game_id, park_id FROM games
            UNION ALL SELECT away_team_id, year_id, game_id, park_id FROM games),
o AS (SELECT tg.*, p.lng, p.lat,
        lag(p.lng) OVER w AS plng, lag(p.lat) OVER w AS plat, lag(game_id) OVER w AS pg
      FROM tg LEFT JOIN parks p USING (park_id)
      WINDOW w AS (PARTITION BY team_id, year_id ORDER BY substr(game_id, 4, 8), game_id)),
d AS (SELECT *, pg IS NOT NULL AND lng IS NOT NULL AND lat IS NOT NULL AND plng IS NOT NULL AND plat IS NOT NULL AS ok,
        2 * 6371000.0 * asin(least(1, sqrt(power(sin(radians(lat - plat) / 2), 2)
          + cos(radians(plat)) * cos(radians(lat)) * power(sin(radians(lng - plng) / 2), 2)))) AS dist FROM o)
SELECT team_id, year_id, count(*) AS n_games, count(*) FILTER (WHERE ok) AS n_legs,
       coalesce(sum(dist) FILTER (WHERE ok), 0) / 1000.0 AS total_km
FROM d GROUP BY ALL
