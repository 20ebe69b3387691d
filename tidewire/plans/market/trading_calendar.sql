WITH bars AS (
  SELECT series, bar_date, open, close, volume, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series, bar_date ORDER BY loaded_at DESC) AS rn
    FROM market_bars) WHERE rn = 1),
sess AS (SELECT DISTINCT bar_date AS s FROM bars WHERE series = 'SPX'),
days AS (
  SELECT CAST(unnest(generate_series((SELECT min(s) FROM sess), (SELECT max(s) FROM sess), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, s IS NOT NULL AS is_session,
  (SELECT max(s) FROM sess WHERE s < day) AS prev_session,
  (SELECT min(s) FROM sess WHERE s > day) AS next_session
FROM days LEFT JOIN sess ON day = s
