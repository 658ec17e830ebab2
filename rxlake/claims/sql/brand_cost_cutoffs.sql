SELECT year, prescribers, cutoff,
    count(*) FILTER (brand_cost > cutoff) AS above_cutoff,
    count(*) FILTER (brand_cost = cutoff) AS at_cutoff
FROM gold_profiles JOIN cutoff_versions USING (year)
WHERE version = 'loaded'
GROUP BY year, prescribers, cutoff
