SELECT (row_number() OVER (ORDER BY brand_cost DESC, npi))::INTEGER AS spend_rank, *
FROM gold_profiles
WHERE year = 2023
QUALIFY spend_rank <= 20
