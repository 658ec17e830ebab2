WITH totals AS (
    SELECT year, brand_name, generic_name, count(DISTINCT npi) AS prescribers,
        sum(total_claims)::BIGINT AS total_claims, round(sum(dollars), 2)::DOUBLE AS total_cost
    FROM classified_claims
    GROUP BY ALL
),
priced AS (SELECT *, total_cost / total_claims AS cost_per_claim FROM totals)
SELECT c.*, round(c.total_cost - p.total_cost, 2) AS cost_change,
    c.total_claims / p.total_claims AS volume_ratio,
    c.cost_per_claim / nullif(p.cost_per_claim, 0) AS price_ratio
FROM priced c
LEFT JOIN priced p
    ON p.brand_name = c.brand_name AND p.generic_name = c.generic_name AND p.year = c.year - 1
