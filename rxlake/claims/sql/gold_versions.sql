-- The profiles of each version of the silver rows.
WITH counted AS (
    SELECT *,
        count(specialty) OVER (PARTITION BY version, npi, year, specialty) AS specialty_rows,
        count(state) OVER (PARTITION BY version, npi, year, state) AS state_rows
    FROM silver_versions
),
totals AS (
    SELECT version, npi, year,
        first(specialty ORDER BY specialty_rows DESC, specialty) AS specialty,
        first(state ORDER BY state_rows DESC, state) AS state,
        sum(total_claims)::BIGINT AS claims,
        round(sum(dollars), 2)::DOUBLE AS total_cost,
        coalesce(sum(total_claims) FILTER (is_brand), 0)::BIGINT AS brand_claims,
        round(coalesce(sum(dollars) FILTER (is_brand), 0), 2)::DOUBLE AS brand_cost,
        count(DISTINCT generic_name) AS distinct_drugs
    FROM counted
    GROUP BY version, npi, year
)
SELECT version, npi, year, specialty, state, claims AS total_claims, total_cost,
    total_cost / claims AS cost_per_claim, brand_claims, brand_cost,
    brand_claims / claims AS brand_claim_share,
    brand_cost / nullif(total_cost, 0) AS brand_cost_share, distinct_drugs
FROM totals
