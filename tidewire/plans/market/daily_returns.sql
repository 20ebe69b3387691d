WITH bars AS (
  SELECT series, bar_date, open, close, volume, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series, bar_date ORDER BY loaded_at DESC) AS rn
    FROM market_bars) WHERE rn = 1),
sess AS (SELECT DISTINCT bar_date AS s FROM bars WHERE series = 'SPX')
SELECT series, bar_date,
  CASE WHEN close IS NULL OR prev IS NULL OR isnan(close) OR isnan(prev) OR prev = 0 THEN NULL
       ELSE (close - prev) / prev END AS ret
FROM (SELECT series, bar_date, close, lag(close) OVER (PARTITION BY series ORDER BY bar_date) AS prev FROM bars)
