WITH s AS (SELECT player_id FROM (SELECT DISTINCT player_id FROM batting)
           WHERE ((('0x' || substr(md5('42:' || player_id), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0 < 0.1)
SELECT b.player_id, b.year_id, b.team_id, b.G, b.PA, b.H, b.HR, p.birth_year, p.birth_country
FROM batting b JOIN s USING (player_id) LEFT JOIN people p USING (player_id)
