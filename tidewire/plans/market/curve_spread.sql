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
  FROM grid g ASOF LEFT JOIN usable u ON g.series = u.series AND g.date >= u.bar_date)
SELECT a.date, a.level - b.level AS spread
FROM levels a JOIN levels b ON a.date = b.date AND a.series = 'US10Y' AND b.series = 'US2Y'
WHERE a.level IS NOT NULL AND b.level IS NOT NULL
