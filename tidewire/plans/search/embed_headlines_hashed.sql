WITH headlines AS (
  SELECT title, min(CAST(try_strptime(article_date, '%Y%m%d') AS DATE)) AS date
  FROM news_articles
  WHERE title IS NOT NULL AND regexp_full_match(article_date, '[0-9]{8}')
    AND try_strptime(article_date, '%Y%m%d') IS NOT NULL
  GROUP BY title),
hs AS (
  SELECT title, list_transform(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')[1:32],
                               lambda x: ('0x' || substr(md5(x), 1, 15))::BIGINT) AS h
  FROM headlines)
SELECT title, list_transform(range(32), lambda j: CAST(coalesce(list_sum(list_transform(h, lambda v: CASE WHEN (v >> j) & 1 = 1 THEN 1 ELSE -1 END)), 0) / greatest(len(h), 1) AS FLOAT)) AS vector FROM hs
