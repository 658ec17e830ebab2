SELECT npi, coalesce(specialty, 'Unknown') AS specialty,
    ln(1 + total_claims) AS log_total_claims,
    ln(1 + total_cost) AS log_total_cost,
    ln(1 + cost_per_claim) AS log_cost_per_claim,
    ln(1 + brand_claims) AS log_brand_claims,
    ln(1 + brand_cost) AS log_brand_cost,
    ln(1 + distinct_drugs) AS log_distinct_drugs,
    brand_claim_share, coalesce(brand_cost_share, 0) AS brand_cost_share, split, label
FROM next_year_labels JOIN train_test_split USING (npi, label)
