WITH o AS (SELECT * FROM label_versions WHERE version = 'loaded' AND cutoff IS NOT NULL),
u AS (SELECT * FROM label_versions WHERE version = 'updated' AND cutoff IS NOT NULL)
SELECT npi, year AS feature_year, o.label AS old_label, u.label AS new_label,
    CASE WHEN o.label IS NULL THEN 'added'
         WHEN u.label IS NULL THEN 'removed'
         WHEN o.next_brand_cost = u.next_brand_cost THEN 'cutoff'
         ELSE 'own_cost' END AS cause
FROM o FULL JOIN u USING (npi, year)
WHERE o.label IS DISTINCT FROM u.label
