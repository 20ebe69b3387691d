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
  FROM targets)
SELECT date, volume, price, ret, bin, bin_label FROM labelled
