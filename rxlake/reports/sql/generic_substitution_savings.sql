WITH prices AS (
    SELECT year, generic_name, sum(total_drug_cost) / sum(total_claims) AS price
    FROM classified_claims
    WHERE is_generic
    GROUP BY ALL
)
SELECT npi, year, count(DISTINCT generic_name) AS substitutable_drugs,
    sum(total_claims)::BIGINT AS substitutable_claims,
    sum(total_drug_cost) AS substitutable_cost,
    sum(greatest(total_drug_cost - total_claims * price, 0)) AS saving
FROM classified_claims JOIN prices USING (year, generic_name)
WHERE is_brand
GROUP BY npi, year
