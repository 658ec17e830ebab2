-- Every profile of every version with its label; cutoff is null if the next year is unknown.
SELECT g.*, n.brand_cost AS next_brand_cost, c.cutoff,
    coalesce(n.brand_cost > c.cutoff, false)::INTEGER AS label
FROM gold_versions g
LEFT JOIN gold_versions n ON n.version = g.version AND n.npi = g.npi AND n.year = g.year + 1
LEFT JOIN cutoff_versions c ON c.version = g.version AND c.year = g.year + 1
