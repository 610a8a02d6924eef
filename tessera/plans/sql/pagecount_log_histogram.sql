SELECT floor(exp(floor(ln(CASE WHEN requests = 0 THEN 0.001 ELSE requests END) * 10) / 10))::BIGINT AS bin,
       count(*) AS n_rows, sum(requests)::BIGINT AS total_requests
FROM pagecounts GROUP BY ALL
