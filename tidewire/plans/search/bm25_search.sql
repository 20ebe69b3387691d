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
toks AS (SELECT id, regexp_extract_all(lower(headline), '[\p{L}\p{N}]+') AS t FROM st),
post AS (
  SELECT term, id, CAST(count(*) AS INTEGER) AS tf, CAST(any_value(len(t)) AS INTEGER) AS doc_len
  FROM (SELECT id, t, unnest(t) AS term FROM toks) GROUP BY term, id),
dfs AS (SELECT term, count(*) AS df FROM post GROUP BY term),
stats AS (SELECT count(*) AS n, avg(len(t)) AS avgdl FROM toks),
qt AS (SELECT DISTINCT query_id, term FROM (
  SELECT query_id, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS term FROM scenario_queries)),
sc AS (
  SELECT qt.query_id, p.id,
    sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * doc_len / avgdl))) AS score
  FROM qt JOIN post p USING (term) JOIN dfs USING (term), stats GROUP BY qt.query_id, p.id),
bm AS (
  SELECT query_id, CAST(rank AS INTEGER) AS rank, id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, id) AS rank FROM sc WHERE score > 0)
  WHERE rank <= 10)
SELECT query_id, rank, id, score FROM bm
