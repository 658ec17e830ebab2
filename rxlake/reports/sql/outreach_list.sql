WITH drugs AS (
    SELECT year, npi, brand_name, generic_name, sum(total_claims)::BIGINT AS drug_claims,
        round(sum(dollars), 2)::DOUBLE AS drug_cost
    FROM classified_claims
    WHERE year = 2024 AND is_brand
    GROUP BY ALL
)
SELECT npi,
    (row_number() OVER (PARTITION BY npi
                        ORDER BY drug_cost DESC, brand_name, generic_name))::INTEGER AS drug_rank,
    brand_name, generic_name, drug_claims, drug_cost, drug_cost / brand_cost AS share_of_brand_cost,
    generic_name IN (SELECT generic_name FROM classified_claims WHERE year = 2024 AND is_generic)
        AS generic_available
FROM drugs JOIN gold_profiles USING (npi, year) JOIN brand_cost_cutoffs USING (year)
WHERE brand_cost > cutoff
QUALIFY drug_rank <= 3
