WITH cells AS (
    SELECT file_year, column_name, cell, regexp_full_match(cell, '[\s\v]*') AS blank,
        CASE column_name
            WHEN 'tot_clms' THEN total_claims IS NULL
            WHEN 'tot_30day_fills' THEN total_30day_fills IS NULL
            WHEN 'tot_day_suply' THEN total_day_supply IS NULL
            WHEN 'tot_drug_cst' THEN total_drug_cost IS NULL
            WHEN 'tot_benes' THEN total_beneficiaries IS NULL END AS no_number
    FROM typed_rows
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^(prscrbr|brnd|gnrc|tot|ge65)_')))
    WHERE delivery = 'raw'
)
SELECT file_year, column_name, count(*) AS n_rows,
    count(*) FILTER (cell IS NULL) AS null_rows,
    count(*) FILTER (blank) AS blank_rows,
    count(DISTINCT cell) AS distinct_values,
    max(length(cell))::INTEGER AS max_length,
    CASE WHEN count(no_number) > 0 THEN count(*) FILTER (no_number AND NOT blank) END
        AS unparsed_rows
FROM cells
GROUP BY file_year, column_name
