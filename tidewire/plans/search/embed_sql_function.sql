WITH hs AS (
  SELECT query_id, query_text, list_transform(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')[1:32],
                                              lambda x: ('0x' || substr(md5(x), 1, 15))::BIGINT) AS h
  FROM scenario_queries)
SELECT query_id, CASE WHEN query_text IS NULL THEN NULL ELSE list_transform(range(32), lambda j: CAST(coalesce(list_sum(list_transform(h, lambda v: CASE WHEN (v >> j) & 1 = 1 THEN 1 ELSE -1 END)), 0) / greatest(len(h), 1) AS FLOAT)) END AS vector FROM hs
