SELECT version, year, count(*) AS prescribers,
    list(brand_cost ORDER BY brand_cost)[(9 * count(*) + 9) // 10] AS cutoff
FROM gold_versions
GROUP BY version, year
