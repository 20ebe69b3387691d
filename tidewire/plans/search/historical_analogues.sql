WITH headlines AS (
  SELECT title, min(CAST(try_strptime(article_date, '%Y%m%d') AS DATE)) AS date
  FROM news_articles
  WHERE title IS NOT NULL AND regexp_full_match(article_date, '[0-9]{8}')
    AND try_strptime(article_date, '%Y%m%d') IS NOT NULL
  GROUP BY title),
lines AS (
  SELECT DISTINCT article_id, title FROM news_articles
  WHERE title IS NOT NULL AND regexp_full_match(article_date, '[0-9]{8}')
    AND try_strptime(article_date, '%Y%m%d') IS NOT NULL),
vec AS (
  SELECT article_id, any_value(vector) AS vector FROM article_vectors
  WHERE encoder = 'enc-2024a' AND vector IS NOT NULL AND len(vector) = 32 GROUP BY article_id),
pt AS (SELECT l.title, arg_min(v.vector, l.article_id) AS vector FROM lines l JOIN vec v USING (article_id) GROUP BY l.title),
st AS (
  SELECT CAST(row_number() OVER (ORDER BY h.date, h.title) - 1 AS BIGINT) AS id,
         strftime(h.date, '%Y-%m-%d') AS date, h.title AS headline, pt.vector
  FROM headlines h JOIN pt USING (title)),
q AS (SELECT query_id, vector AS qv, as_of FROM scenario_queries WHERE vector IS NOT NULL AND len(vector) = 32),
d AS (
  SELECT q.query_id, q.as_of, st.id, st.date,
    list_reduce(list_transform(range(32), lambda i: (CAST(qv[i + 1] AS DOUBLE) - CAST(st.vector[i + 1] AS DOUBLE))
      * (CAST(qv[i + 1] AS DOUBLE) - CAST(st.vector[i + 1] AS DOUBLE))), lambda a, b: a + b) AS distance
  FROM q, st),
bars AS (
  SELECT series, bar_date, open, close, volume, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series, bar_date ORDER BY loaded_at DESC) AS rn
    FROM market_bars) WHERE rn = 1),
spx AS (SELECT bar_date AS date, close, lag(close) OVER (ORDER BY bar_date) AS prev FROM bars WHERE series = 'SPX'),
rets AS (SELECT date, CASE WHEN close IS NULL OR prev IS NULL OR isnan(close) OR isnan(prev) OR prev = 0 THEN NULL
                           ELSE (close - prev) / prev END AS ret FROM spx),
targets AS (
  SELECT date, CASE WHEN ret IS NULL THEN NULL WHEN ret <= -1 THEN 0 WHEN ret <= -0.1 THEN 1
         WHEN ret <= -0.05 THEN 2 WHEN ret <= -0.03 THEN 3 WHEN ret <= -0.01 THEN 4
         WHEN ret <= 0.01 THEN 5 WHEN ret <= 0.03 THEN 6 WHEN ret <= 0.05 THEN 7
         WHEN ret <= 0.1 THEN 8 WHEN ret <= 1 THEN 9 ELSE 10 END AS bin FROM rets),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, id) AS rank FROM d
    WHERE as_of IS NULL OR CAST(date AS DATE) < as_of)
  WHERE rank <= 5),
nx AS (SELECT top.*, (SELECT min(t.date) FROM targets t WHERE t.date > CAST(top.date AS DATE)) AS ns FROM top)
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, distance,
  CASE WHEN ns IS NOT NULL AND (as_of IS NULL OR ns < as_of) THEN (SELECT t.bin FROM targets t WHERE t.date = ns) END AS next_bin
FROM nx
