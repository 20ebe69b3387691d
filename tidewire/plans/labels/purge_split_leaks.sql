WITH bars AS (
  SELECT series, bar_date, open, close, volume, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series, bar_date ORDER BY loaded_at DESC) AS rn
    FROM market_bars) WHERE rn = 1),
sess AS (SELECT DISTINCT bar_date AS s FROM bars WHERE series = 'SPX'),
ends AS (
  SELECT s, coalesce(lead(s, 14) OVER (ORDER BY s), (SELECT max(s) FROM sess)) AS window_end FROM sess),
arts AS (
  SELECT article_id, any_value(title) AS title,
    any_value(CASE WHEN regexp_full_match(article_date, '[0-9]{8}')
                   THEN CAST(try_strptime(article_date, '%Y%m%d') AS DATE) END) AS d
  FROM news_articles GROUP BY article_id),
events AS (
  SELECT article_id, regexp_extract_all(lower(title), '[\p{L}\p{N}]+')[1:32] AS tokens,
    CASE WHEN d < DATE '2022-01-01' THEN 1 WHEN d < DATE '2024-01-01' THEN 2 ELSE 3 END AS place,
    (SELECT min(s) FROM sess WHERE s > d) AS r
  FROM arts WHERE d < DATE '2026-01-01'),
marked AS (
  SELECT article_id, ['train', 'validate', 'test'][place] AS split,
    coalesce((place = 1 AND window_end >= DATE '2022-01-01') OR (place = 2 AND window_end >= DATE '2024-01-01'), false) AS window_leak,
    coalesce(len(tokens) > 0 AND min(place) OVER (PARTITION BY tokens) < place, false) AS text_leak
  FROM events LEFT JOIN ends ON s = r)
SELECT article_id, split, window_leak, text_leak,
  CASE WHEN NOT window_leak AND NOT text_leak THEN split END AS clean_split
FROM marked
