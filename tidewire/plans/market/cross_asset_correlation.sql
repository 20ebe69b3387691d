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
rets AS (
  SELECT series, date, CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE (level - prev) / prev END AS ret
  FROM (SELECT series, date, level, lag(level) OVER (PARTITION BY series ORDER BY date) AS prev FROM levels)),
r4 AS (SELECT * FROM rets WHERE series IN ('SPX', 'BOND', 'GOLD', 'WTI')),
pairs AS (
  SELECT a.series AS sa, b.series AS sb, a.date,
    CASE WHEN a.ret IS NOT NULL AND b.ret IS NOT NULL THEN a.ret END AS x,
    CASE WHEN a.ret IS NOT NULL AND b.ret IS NOT NULL THEN b.ret END AS y
  FROM r4 a JOIN r4 b ON a.date = b.date AND a.series < b.series),
c AS (
  SELECT date,
    CASE WHEN count(x) OVER w = 21 AND stddev_samp(x) OVER w <> 0 AND stddev_samp(y) OVER w <> 0
         THEN covar_samp(x, y) OVER w / (stddev_samp(x) OVER w * stddev_samp(y) OVER w) END AS c
  FROM pairs WINDOW w AS (PARTITION BY sa, sb ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW))
SELECT date, avg(c) AS corr, CAST(count(c) AS INTEGER) AS pairs FROM c GROUP BY date HAVING count(c) > 0
