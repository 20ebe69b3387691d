WITH bars AS (
  SELECT series, bar_date, open, close, volume, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series, bar_date ORDER BY loaded_at DESC) AS rn
    FROM market_bars) WHERE rn = 1),
sess AS (SELECT DISTINCT bar_date AS s FROM bars WHERE series = 'SPX'),
arts AS (
  SELECT article_id, any_value(published_at) AS published_at, any_value(article_date) AS article_date
  FROM news_articles GROUP BY article_id),
timed AS (
  SELECT article_id, published_at,
    CASE WHEN regexp_full_match(article_date, '[0-9]{8}')
         THEN CAST(try_strptime(article_date, '%Y%m%d') AS DATE) END AS d,
    CAST(published_at AT TIME ZONE 'America/New_York' AS DATE) AS local_date,
    hour(published_at AT TIME ZONE 'America/New_York') * 60
      + minute(published_at AT TIME ZONE 'America/New_York') AS local_minute
  FROM arts)
SELECT article_id,
  CASE WHEN published_at IS NOT NULL AND local_minute < 570 AND local_date IN (SELECT s FROM sess)
       THEN local_date ELSE (SELECT min(s) FROM sess WHERE s > coalesce(local_date, d)) END AS reaction
FROM timed WHERE published_at IS NOT NULL OR d IS NOT NULL
