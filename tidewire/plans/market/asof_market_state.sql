WITH bars AS (
  SELECT series, bar_date, open, close, volume, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series, bar_date ORDER BY loaded_at DESC) AS rn
    FROM market_bars) WHERE rn = 1),
sess AS (SELECT DISTINCT bar_date AS s FROM bars WHERE series = 'SPX'),
usable AS (SELECT series, bar_date, close FROM bars WHERE close IS NOT NULL AND NOT isnan(close)),
starts AS (SELECT series, min(bar_date) AS start FROM usable GROUP BY series),
grid AS (SELECT st.series, s AS date FROM starts st JOIN sess ON s >= st.start),
levels AS (
  SELECT g.series, g.date, u.close AS level, u.bar_date <> g.date AS filled
  FROM grid g ASOF LEFT JOIN usable u ON g.series = u.series AND g.date >= u.bar_date),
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
  FROM arts),
known AS (
  SELECT article_id,
    CASE WHEN published_at IS NOT NULL AND local_minute >= 960 AND local_date IN (SELECT s FROM sess)
         THEN local_date ELSE (SELECT max(s) FROM sess WHERE s < coalesce(local_date, d)) END AS close_date
  FROM timed WHERE published_at IS NOT NULL OR d IS NOT NULL)
SELECT k.article_id, k.close_date, l.level AS spx
FROM known k LEFT JOIN levels l ON l.series = 'SPX' AND l.date = k.close_date
WHERE k.close_date IS NOT NULL
