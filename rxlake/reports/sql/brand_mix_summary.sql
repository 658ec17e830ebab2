WITH totals AS (
    SELECT year,
        CASE grouping(state, specialty) WHEN 0 THEN 'state_specialty' WHEN 1 THEN 'state'
                                        WHEN 2 THEN 'specialty' ELSE 'all' END AS breakdown,
        state, specialty, count(*) AS prescribers,
        sum(total_claims)::BIGINT AS total_claims,
        sum(total_cost::DECIMAL(30, 2))::DOUBLE AS total_cost,
        sum(brand_claims)::BIGINT AS brand_claims,
        sum(brand_cost::DECIMAL(30, 2))::DOUBLE AS brand_cost
    FROM gold_profiles
    GROUP BY year, CUBE (state, specialty)
)
SELECT *, brand_claims / total_claims AS brand_claim_share,
    brand_cost / nullif(total_cost, 0) AS brand_cost_share
FROM totals
