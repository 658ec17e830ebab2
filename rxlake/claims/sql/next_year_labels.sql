SELECT * EXCLUDE (version, next_brand_cost, cutoff)
FROM label_versions
WHERE version = 'loaded' AND year = 2023
