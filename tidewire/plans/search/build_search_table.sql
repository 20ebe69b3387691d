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
  FROM headlines h JOIN pt USING (title))
SELECT id, date, headline, vector FROM st
