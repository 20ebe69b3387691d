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
vecs AS (
  SELECT article_id, any_value(vector) AS vector FROM article_vectors
  WHERE encoder = 'enc-2024a' AND vector IS NOT NULL AND len(vector) = 32 GROUP BY article_id),
j AS (SELECT v.article_id, v.vector, t.category FROM vecs v JOIN clean t USING (article_id) WHERE t.category IS NOT NULL),
pos AS (SELECT category, i, avg(CAST(vector[i + 1] AS DOUBLE)) AS m FROM j, range(32) t(i) GROUP BY category, i),
cent AS (SELECT category AS cc, list(m ORDER BY i) AS c FROM pos GROUP BY category),
d AS (
  SELECT j.article_id, j.category, j.category = cent.cc AS own_c,
    sqrt(list_sum(list_transform(range(32), lambda i: (CAST(j.vector[i + 1] AS DOUBLE) - cent.c[i + 1]) ** 2))) AS dist
  FROM j, cent),
per AS (
  SELECT article_id, category, max(CASE WHEN own_c THEN dist END) AS own, min(CASE WHEN NOT own_c THEN dist END) AS other
  FROM d GROUP BY article_id, category)
SELECT category, count(*) AS n, avg(own) AS own, avg(other) AS other,
  CASE WHEN avg(other) <> 0 THEN avg(own) / avg(other) END AS ratio
FROM per GROUP BY category
