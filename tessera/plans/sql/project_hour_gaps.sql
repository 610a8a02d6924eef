WITH h AS (SELECT DISTINCT project_name, dump_hour FROM pagecounts),
l AS (SELECT *, lag(dump_hour) OVER (PARTITION BY project_name ORDER BY dump_hour) AS prev FROM h)
SELECT project_name, prev + INTERVAL 1 HOUR AS gap_start, dump_hour - INTERVAL 1 HOUR AS gap_end,
       (epoch(dump_hour - prev) / 3600 - 1)::BIGINT AS n_hours
FROM l WHERE dump_hour > prev + INTERVAL 1 HOUR
