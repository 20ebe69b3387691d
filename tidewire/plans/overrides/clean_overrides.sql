WITH norm AS (
  SELECT lower(trim(scenario)) AS scenario, article_id, upper(indicator) AS indicator, horizon, override, created_at
  FROM chain_overrides),
valid AS (
  SELECT * FROM norm WHERE indicator IN ('SPX', 'VIX', 'DXY', 'WTI', 'US10Y') AND horizon IN (1, 5, 15)
    AND override IS NOT NULL AND override BETWEEN -2 AND 2),
clean AS (
  SELECT scenario, article_id, indicator, horizon, override, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY scenario, article_id, indicator, horizon
                                 ORDER BY created_at DESC, override DESC) AS rn FROM valid) WHERE rn = 1)
SELECT * FROM clean
