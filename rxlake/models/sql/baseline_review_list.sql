SELECT npi, row_number() OVER (ORDER BY brand_cost DESC, npi) AS score_rank, brand_cost AS score,
    specialty, state, label
FROM next_year_labels
QUALIFY score_rank <= (count(*) OVER () + 9) // 10
