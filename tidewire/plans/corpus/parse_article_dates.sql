SELECT article_id, article_date, d AS date, d IS NOT NULL AS valid
FROM (
  SELECT article_id, article_date,
         CASE WHEN regexp_full_match(article_date, '[0-9]{8}')
              THEN CAST(try_strptime(article_date, '%Y%m%d') AS DATE) END AS d
  FROM news_articles)
