SELECT prscrbr_npi, prscrbr_last_org_name, prscrbr_first_name, prscrbr_city, prscrbr_state_abrvtn,
    prscrbr_type, brnd_name, gnrc_name, tot_clms, tot_30day_fills, tot_day_suply, tot_drug_cst,
    tot_benes, ge65_tot_clms, file_year,
    concat_ws(',',
        CASE WHEN NOT good_npi THEN 'bad_npi' END,
        CASE WHEN brand_name IS NULL THEN 'no_brand_name' END,
        CASE WHEN generic_name IS NULL THEN 'no_generic_name' END,
        CASE WHEN total_claims IS NULL OR total_claims <= 0 THEN 'bad_claims' END,
        CASE WHEN total_drug_cost IS NULL OR total_drug_cost < 0 THEN 'bad_cost' END) AS reasons
FROM typed_rows
WHERE delivery = 'raw' AND NOT is_valid
