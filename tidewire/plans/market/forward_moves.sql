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
ind AS (SELECT series, unit FROM series_info WHERE is_indicator),
lv AS (
  SELECT l.series, l.date, l.level AS a, i.unit,
    lead(l.level, 1) OVER w AS b1, lead(l.level, 5) OVER w AS b5, lead(l.level, 15) OVER w AS b15
  FROM levels l JOIN ind i ON i.series = l.series WINDOW w AS (PARTITION BY l.series ORDER BY l.date)),
m AS (
  SELECT series, date, 1 AS horizon, a, b1 AS b, unit FROM lv
  UNION ALL SELECT series, date, 5, a, b5, unit FROM lv
  UNION ALL SELECT series, date, 15, a, b15, unit FROM lv)
SELECT series, date, horizon,
  CASE unit WHEN 'return' THEN (b - a) / a WHEN 'bp' THEN (b - a) * 100 ELSE b - a END AS move
FROM m WHERE b IS NOT NULL AND a <> 0
