WITH s AS (
  SELECT home_team_id AS team_id, year_id, 1 AS home, home_runs_ct AS rf, away_runs_ct AS ra FROM games
  UNION ALL SELECT away_team_id, year_id, 0, away_runs_ct, home_runs_ct FROM games)
SELECT team_id, year_id, count(*) AS G, sum(home)::BIGINT AS home_G, count(*) FILTER (WHERE rf > ra) AS wins,
       count(*) FILTER (WHERE rf < ra) AS losses, count(*) FILTER (WHERE rf = ra) AS ties,
       sum(rf)::BIGINT AS runs_for, sum(ra)::BIGINT AS runs_against
FROM s GROUP BY ALL
