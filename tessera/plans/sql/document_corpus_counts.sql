WITH d AS (SELECT lang, coalesce(text, '') AS t FROM documents)
SELECT lang, count(*) AS n_docs,
       sum(CASE WHEN t = '' THEN 0 ELSE length(t) - length(replace(t, chr(10), '')) + 1 END)::BIGINT AS n_lines,
       sum(len(list_filter(regexp_split_to_array(t, '\s+'), lambda w: w <> '')))::BIGINT AS n_words,
       sum(length(t))::BIGINT AS n_chars, sum(octet_length(encode(t)))::BIGINT AS n_bytes
FROM d GROUP BY lang
