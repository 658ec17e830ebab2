WITH files AS (
    SELECT file_year, file_name, names, count(*) FILTER (is_data) AS data_lines,
        ['prscrbr_npi', 'prscrbr_last_org_name', 'prscrbr_first_name', 'prscrbr_city',
         'prscrbr_state_abrvtn', 'prscrbr_type', 'brnd_name', 'gnrc_name', 'tot_clms',
         'tot_30day_fills', 'tot_day_suply', 'tot_drug_cst', 'tot_benes'] AS required
    FROM csv_lines
    GROUP BY file_year, file_name, names
)
SELECT file_year, file_name, len(names)::INTEGER AS n_columns, data_lines,
    coalesce(array_to_string(list_sort([n FOR n IN required IF n NOT IN names]), ','), '')
        AS missing_columns,
    coalesce(array_to_string(
        list_sort(list_distinct([n FOR n IN names IF n <> '' AND n NOT IN required])), ','), '')
        AS extra_columns,
    missing_columns = '' AS usable
FROM files
