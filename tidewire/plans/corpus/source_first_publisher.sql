WITH seen AS (
  SELECT title, source, published_at AS t, CASE WHEN regexp_full_match(article_date, '[0-9]{8}') THEN try_strptime(article_date, '%Y%m%d') END AS d
  FROM news_articles WHERE regexp_matches(title, '[^\s\p{Z}]')),
bounds AS (
  SELECT title, source, coalesce(t, d) AS earliest, coalesce(t, d + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND) AS latest
  FROM seen WHERE t IS NOT NULL OR d IS NOT NULL),
titles AS (SELECT DISTINCT title, source FROM bounds),
marked AS (
  SELECT source, EXISTS (
    SELECT 1 FROM bounds o WHERE o.title = titles.title AND o.source <> titles.source
      AND o.latest < (SELECT min(earliest) FROM bounds b WHERE b.title = titles.title AND b.source = titles.source)) AS copied
  FROM titles)
SELECT source, count(*) AS titles, count(*) FILTER (NOT copied) AS first_titles, count(*) FILTER (copied) AS copied_titles,
  count(*) FILTER (NOT copied) / count(*) AS first_share
FROM marked GROUP BY source
