WITH bars AS (
  SELECT series, bar_date, open, close, volume, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series, bar_date ORDER BY loaded_at DESC) AS rn
    FROM market_bars) WHERE rn = 1),
spx AS (
  SELECT bar_date, volume, close, lag(close) OVER (ORDER BY bar_date) AS prev
  FROM bars WHERE series = 'SPX'),
rets AS (
  SELECT bar_date AS date, volume, close AS price,
         CASE WHEN close IS NULL OR prev IS NULL OR isnan(close) OR isnan(prev) OR prev = 0 THEN NULL
              ELSE (close - prev) / prev END AS ret
  FROM spx),
targets AS (
  SELECT date, volume, price, ret,
    CASE WHEN ret IS NULL THEN NULL WHEN ret <= -1 THEN 0 WHEN ret <= -0.1 THEN 1
         WHEN ret <= -0.05 THEN 2 WHEN ret <= -0.03 THEN 3 WHEN ret <= -0.01 THEN 4
         WHEN ret <= 0.01 THEN 5 WHEN ret <= 0.03 THEN 6 WHEN ret <= 0.05 THEN 7
         WHEN ret <= 0.1 THEN 8 WHEN ret <= 1 THEN 9 ELSE 10 END AS bin
  FROM rets),
labelled AS (
  SELECT *, ['(-inf, -1]', '(-1, -0.1]', '(-0.1, -0.05]', '(-0.05, -0.03]', '(-0.03, -0.01]',
             '(-0.01, 0.01]', '(0.01, 0.03]', '(0.03, 0.05]', '(0.05, 0.1]', '(0.1, 1]', '(1, inf]'][bin + 1] AS bin_label
  FROM targets),
catalog AS (
  SELECT class_name, CAST(row_number() OVER (ORDER BY class_name) - 1 AS BIGINT) AS label, bin
  FROM (SELECT DISTINCT 'price_' || bin_label AS class_name, bin FROM labelled WHERE bin IS NOT NULL)),
headlines AS (
  SELECT title, min(CAST(try_strptime(article_date, '%Y%m%d') AS DATE)) AS date
  FROM news_articles
  WHERE title IS NOT NULL AND regexp_full_match(article_date, '[0-9]{8}')
    AND try_strptime(article_date, '%Y%m%d') IS NOT NULL
  GROUP BY title),
shifted AS (SELECT date, lead(bin) OVER (ORDER BY date) AS bin FROM labelled),
pairs AS (
  SELECT h.title, h.date, s.bin, c.label
  FROM headlines h JOIN shifted s ON h.date = s.date JOIN catalog c ON c.bin = s.bin),
toks AS (
  SELECT DISTINCT title, bin, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS token
  FROM pairs),
per_token AS (
  SELECT token, count(*) AS headlines,
         CAST(sum(CASE WHEN bin <> 5 THEN 1 ELSE 0 END) AS BIGINT) AS large_moves
  FROM toks GROUP BY token),
totals AS (
  SELECT count(*) AS n, CAST(coalesce(sum(CASE WHEN bin <> 5 THEN 1 ELSE 0 END), 0) AS BIGINT) AS large
  FROM pairs)
SELECT token, headlines, large_moves, large_moves / headlines AS share,
       CASE WHEN (SELECT n FROM totals) > 0 THEN (SELECT large FROM totals) / (SELECT n FROM totals) END
         AS corpus_share,
       CASE WHEN (SELECT large FROM totals) > 0
            THEN (large_moves * (SELECT n FROM totals)) / (headlines * (SELECT large FROM totals)) END AS lift
FROM per_token
