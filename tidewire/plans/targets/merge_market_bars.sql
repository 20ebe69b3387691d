SELECT series, bar_date, open, close, volume, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY series, bar_date ORDER BY loaded_at DESC) AS rn
  FROM market_bars) WHERE rn = 1
