WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY tagged_at DESC, tagger DESC) AS rn
    FROM article_tags) WHERE rn = 1),
norm AS (
  SELECT article_id, replace(lower(trim(category)), ' ', '_') AS c, replace(lower(trim(asset_class)), ' ', '_') AS a,
         replace(lower(trim(region)), ' ', '_') AS r, escalation
  FROM latest),
clean AS (
  SELECT article_id,
    CASE WHEN c IN ('geopolitical', 'monetary_policy', 'trade', 'regulatory', 'natural_disaster', 'supply_disruption') THEN c END AS category,
    CASE WHEN a IN ('equity', 'fx', 'commodity', 'rates', 'credit') THEN a END AS asset_class,
    CASE WHEN r IN ('us_domestic', 'developed_markets', 'emerging_markets', 'global') THEN r END AS region,
    escalation
  FROM norm)
SELECT article_id, category, asset_class, region, escalation FROM clean
