WITH totals AS (
    SELECT year, brand_name, generic_name, npi, sum(total_claims)::BIGINT AS total_claims,
        round(sum(dollars), 2)::DOUBLE AS total_cost
    FROM classified_claims
    GROUP BY ALL
),
priced AS (SELECT *, total_cost / total_claims AS cost_per_claim FROM totals),
medians AS (
    SELECT year, brand_name, generic_name, count(*) AS peers,
        list(cost_per_claim ORDER BY cost_per_claim)[(count(*) + 1) // 2] AS median_cost_per_claim
    FROM priced
    GROUP BY year, brand_name, generic_name
)
SELECT *, total_cost - total_claims * median_cost_per_claim AS excess_cost
FROM priced JOIN medians USING (year, brand_name, generic_name)
WHERE peers >= 5 AND median_cost_per_claim > 0 AND cost_per_claim > 3 * median_cost_per_claim
