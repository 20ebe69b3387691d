WITH rl AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY reviewed_at DESC, reviewer DESC, label DESC) AS rn
    FROM review_labels) WHERE rn = 1),
arts AS (SELECT article_id, any_value(title) AS title FROM news_articles GROUP BY article_id),
j AS (
  SELECT rl.article_id, rl.label,
    NOT (contains(lower(title), 'price target') OR contains(lower(title), 'upgrades')
      OR contains(lower(title), 'downgrades') OR contains(lower(title), 'earnings beat')
      OR contains(lower(title), 'earnings miss') OR contains(lower(title), 'trading at')) AS kept
  FROM rl JOIN arts a USING (article_id) WHERE a.title IS NOT NULL)
SELECT count(*) AS reviewed, count_if(kept) AS kept, count_if(label = 'event') AS events,
  CASE WHEN count_if(kept) > 0 THEN count_if(kept AND label = 'event') / count_if(kept) END AS precision,
  CASE WHEN count_if(label = 'event') > 0 THEN count_if(kept AND label = 'event') / count_if(label = 'event') END AS recall
FROM j
