WITH t AS (SELECT project_name, sum(requests)::BIGINT AS total_requests, sum(bytes)::BIGINT AS total_bytes,
                  count(DISTINCT page_title) AS n_titles FROM pagecounts GROUP BY project_name)
SELECT project_name, split_part(project_name, '.', 1) AS language,
       CASE WHEN strpos(project_name, '.') > 0 THEN substr(project_name, strpos(project_name, '.') + 1) END AS project,
       total_requests, total_bytes, n_titles,
       row_number() OVER (ORDER BY total_requests DESC, total_bytes DESC, project_name)::INTEGER AS rank
FROM t
