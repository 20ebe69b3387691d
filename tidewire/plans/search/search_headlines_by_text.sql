WITH headlines AS (
  SELECT title, min(CAST(try_strptime(article_date, '%Y%m%d') AS DATE)) AS date
  FROM news_articles
  WHERE title IS NOT NULL AND regexp_full_match(article_date, '[0-9]{8}')
    AND try_strptime(article_date, '%Y%m%d') IS NOT NULL
  GROUP BY title),
texts AS (
  SELECT NULL AS query_id, title AS text, date FROM headlines
  UNION ALL SELECT query_id, query_text, as_of FROM scenario_queries),
hashed AS (
  SELECT *, list_transform(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')[1:32], lambda x: ('0x' || substr(md5(x), 1, 15))::BIGINT) AS h
  FROM texts WHERE regexp_matches(text, '[\p{L}\p{N}]')),
vectors AS (
  SELECT query_id, text, date, list_transform(range(32), lambda j: CAST(CAST(coalesce(list_sum(list_transform(h, lambda v: CASE WHEN (v >> j) & 1 = 1 THEN 1 ELSE -1 END)), 0) / greatest(len(h), 1) AS FLOAT) AS DOUBLE)) AS v
  FROM hashed),
d AS (
  SELECT q.query_id, t.date, t.text AS headline,
    round(list_reduce(list_transform(range(32), lambda i: (q.v[i + 1] - t.v[i + 1]) * (q.v[i + 1] - t.v[i + 1])), lambda a, b: a + b), 6) AS distance
  FROM vectors q JOIN vectors t ON q.query_id IS NOT NULL AND t.query_id IS NULL AND (q.date IS NULL OR t.date < q.date))
SELECT query_id, CAST(rank AS INTEGER) AS rank, date, headline, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, date, headline) AS rank FROM d)
WHERE rank <= 5
