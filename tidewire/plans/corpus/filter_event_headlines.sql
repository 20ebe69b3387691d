WITH headlines AS (
  SELECT title, min(CAST(try_strptime(article_date, '%Y%m%d') AS DATE)) AS date
  FROM news_articles
  WHERE title IS NOT NULL AND regexp_full_match(article_date, '[0-9]{8}')
    AND try_strptime(article_date, '%Y%m%d') IS NOT NULL
  GROUP BY title)
SELECT title, date FROM headlines
WHERE NOT (contains(lower(title), 'price target') OR contains(lower(title), 'upgrades')
        OR contains(lower(title), 'downgrades') OR contains(lower(title), 'earnings beat')
        OR contains(lower(title), 'earnings miss') OR contains(lower(title), 'trading at'))
