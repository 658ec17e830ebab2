SELECT *,
    concat_ws(',',
        CASE WHEN total_claims < 11 THEN 'too_few_claims_to_publish' END,
        CASE WHEN total_30day_fills < total_claims THEN 'fewer_fills_than_claims' END,
        CASE WHEN total_day_supply < total_claims THEN 'fewer_days_than_claims' END,
        CASE WHEN total_day_supply / total_claims > 366 THEN 'over_a_year_per_claim' END,
        CASE WHEN total_beneficiaries < 1 THEN 'no_patients' END,
        CASE WHEN total_beneficiaries > total_claims THEN 'more_patients_than_claims' END
    ) AS problems
FROM silver_claims
WHERE problems <> ''
