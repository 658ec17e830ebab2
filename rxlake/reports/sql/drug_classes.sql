SELECT brand_name, generic_name, is_generic, is_vaccine, is_brand, count(*) AS silver_rows,
    sum(total_claims)::BIGINT AS total_claims, round(sum(dollars), 2)::DOUBLE AS total_cost
FROM classified_claims
GROUP BY ALL
