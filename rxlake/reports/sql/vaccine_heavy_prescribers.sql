WITH vaccines AS (
    SELECT npi, year,
        round(coalesce(sum(dollars) FILTER (is_vaccine AND NOT is_generic), 0), 2)::DOUBLE
            AS vaccine_cost
    FROM classified_claims
    GROUP BY npi, year
)
SELECT npi, year, specialty, vaccine_cost, brand_cost,
    rank() OVER (PARTITION BY year ORDER BY round(vaccine_cost + brand_cost, 2) DESC)
        AS rank_with_vaccines,
    rank() OVER (PARTITION BY year ORDER BY brand_cost DESC) AS rank_without_vaccines
FROM gold_profiles JOIN vaccines USING (npi, year)
QUALIFY vaccine_cost > brand_cost
