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
  FROM norm),
arts AS (
  SELECT article_id, any_value(title) AS title, any_value(article_date) AS article_date,
         any_value(published_at) AS published_at
  FROM news_articles GROUP BY article_id),
a AS (
  SELECT arts.*, clean.category,
    CASE WHEN regexp_full_match(article_date, '[0-9]{8}') THEN CAST(try_strptime(article_date, '%Y%m%d') AS DATE) END AS d
  FROM arts LEFT JOIN clean USING (article_id)),
dims AS (
  SELECT 'year' AS dimension, coalesce(CAST(year(d) AS VARCHAR), 'invalid') AS value FROM a
  UNION ALL SELECT 'category', coalesce(category, 'untagged') FROM a
  UNION ALL SELECT 'length', CASE WHEN title IS NULL THEN 'null' WHEN length(title) = 0 THEN '0'
      WHEN length(title) <= 40 THEN '1-40' WHEN length(title) <= 80 THEN '41-80'
      WHEN length(title) <= 160 THEN '81-160' ELSE '161+' END FROM a
  UNION ALL SELECT 'granularity', CASE WHEN published_at IS NULL THEN 'date'
      WHEN epoch_us(published_at) % 60000000 = 0 THEN 'minute' ELSE 'second' END FROM a)
SELECT dimension, value, count(*) AS articles FROM dims GROUP BY dimension, value
