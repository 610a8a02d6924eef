WITH t AS (SELECT project_name, page_title, sum(requests)::BIGINT AS requests FROM pagecounts GROUP BY ALL)
SELECT project_name, rk::INTEGER AS rank, page_title, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY project_name ORDER BY requests DESC, page_title) AS rk FROM t) WHERE rk <= 10
