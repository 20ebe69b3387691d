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
  FROM arts),
ind AS (SELECT series, unit FROM series_info WHERE is_indicator),
sidx AS (SELECT s AS session, row_number() OVER (ORDER BY s) - 1 AS idx FROM sess),
sgrid AS (SELECT i.series, i.unit, x.session, x.idx FROM ind i, sidx x),
srows AS (
  SELECT g.*, b.open, CASE WHEN b.close IS NOT NULL AND NOT isnan(b.close) THEN b.close END AS cl
  FROM sgrid g LEFT JOIN bars b ON b.series = g.series AND b.bar_date = g.session),
sfill AS (
  SELECT *, last_value(cl IGNORE NULLS) OVER (PARTITION BY series ORDER BY idx
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM srows),
ssteps AS (
  SELECT *, lag(c) OVER w AS prev_c, lead(c, 4) OVER w AS c5, lead(c, 14) OVER w AS c15,
    CASE unit WHEN 'return' THEN CASE WHEN lag(c) OVER w <> 0 THEN (c - lag(c) OVER w) / lag(c) OVER w END
              WHEN 'bp' THEN (c - lag(c) OVER w) * 100 ELSE c - lag(c) OVER w END AS step
  FROM sfill WINDOW w AS (PARTITION BY series ORDER BY idx)),
ssig AS (
  SELECT *, CASE WHEN count(step) OVER t = 60 THEN stddev_samp(step) OVER t END AS sigma,
    CASE WHEN open IS NOT NULL AND NOT isnan(open) THEN open ELSE prev_c END AS start
  FROM ssteps WINDOW t AS (PARTITION BY series ORDER BY idx ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)),
smv AS (
  SELECT series AS indicator, session AS reaction, h AS horizon, sigma,
    CASE unit WHEN 'return' THEN CASE WHEN start <> 0 THEN (e - start) / start END
              WHEN 'bp' THEN (e - start) * 100 ELSE e - start END AS move
  FROM (SELECT *, 1 AS h, c AS e FROM ssig UNION ALL SELECT *, 5, c5 FROM ssig UNION ALL SELECT *, 15, c15 FROM ssig)),
slab AS (
  SELECT *, CASE WHEN move < -2 * sigma THEN -2 WHEN move < -sigma THEN -1 WHEN move < sigma THEN 0
                 WHEN move < 2 * sigma THEN 1 ELSE 2 END AS label
  FROM smv WHERE move IS NOT NULL AND sigma IS NOT NULL AND sigma <> 0),
events AS (SELECT article_id, (SELECT min(s) FROM sess WHERE s > d) AS reaction FROM timed WHERE d IS NOT NULL),
labels AS (
  SELECT e.article_id, l.indicator, l.horizon, l.move, l.sigma, l.label
  FROM events e JOIN slab l ON l.reaction = e.reaction),
splits AS (
  SELECT article_id, d AS date,
    CASE WHEN d < DATE '2022-01-01' THEN 'train' WHEN d < DATE '2024-01-01' THEN 'validate'
         WHEN d < DATE '2026-01-01' THEN 'test' END AS split
  FROM timed WHERE d IS NOT NULL)
SELECT article_id, indicator, horizon, move, sigma, label FROM labels
