WITH RECURSIVE fitted AS (
    SELECT 0 AS iteration, npi, brand_name, generic_name, total_claims, total_drug_cost,
        NULL::DOUBLE AS expected_cost, 1::DOUBLE AS cost_index
    FROM silver_claims
    WHERE year = 2024
    UNION ALL
    SELECT iteration + 1, npi, brand_name, generic_name, total_claims, total_drug_cost,
        sum(total_claims * price) OVER own,
        coalesce(sum(total_drug_cost) OVER own / nullif(sum(total_claims * price) OVER own, 0), 1)
    FROM (
        SELECT *,
            coalesce(sum(total_drug_cost) OVER drug
                     / nullif(sum(total_claims * cost_index) OVER drug, 0), 0) AS price
        FROM fitted
        WHERE iteration < 10
        WINDOW drug AS (PARTITION BY brand_name, generic_name)
    )
    WINDOW own AS (PARTITION BY npi)
)
SELECT npi, sum(total_drug_cost) AS total_cost, max(expected_cost) AS expected_cost,
    max(cost_index) AS cost_index
FROM fitted
WHERE iteration = 10
GROUP BY npi
