-- The rows of all three deliveries, with the delivered and the typed columns side by side.
WITH delivered AS (
    SELECT 'raw' AS delivery, * FROM raw_claims
    UNION ALL BY NAME
    SELECT 'reissue' AS delivery, * FROM reissued_claims
    UNION ALL BY NAME
    SELECT 'update' AS delivery, * FROM claim_updates
),
parsed AS (
    SELECT *,
        [nullif(regexp_replace(trim(v, ' '), '[ \t\n\v\f\r]+', ' ', 'g'), '')
         FOR v IN [prscrbr_last_org_name, prscrbr_first_name, prscrbr_city, prscrbr_state_abrvtn,
                   prscrbr_type, brnd_name, gnrc_name]] AS texts,
        [try_cast(regexp_extract(
             replace(v, ',', ''),
             '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE)
         FOR v IN [tot_clms, tot_30day_fills, tot_day_suply, tot_drug_cst, tot_benes]] AS numbers
    FROM delivered
),
typed AS (
    SELECT * EXCLUDE (texts, numbers),
        trim(prscrbr_npi, ' ') AS npi,
        texts[1] AS last_org_name,
        texts[2] AS first_name,
        texts[3] AS city,
        upper(replace(texts[4], 'ß', 'SS')) AS state,
        texts[5] AS specialty,
        upper(replace(texts[6], 'ß', 'SS')) AS brand_name,
        upper(replace(texts[7], 'ß', 'SS')) AS generic_name,
        try_cast(trunc(numbers[1]) AS BIGINT) AS total_claims,
        CASE WHEN isfinite(numbers[2]) THEN numbers[2] END AS total_30day_fills,
        try_cast(trunc(numbers[3]) AS BIGINT) AS total_day_supply,
        CASE WHEN isfinite(numbers[4]) THEN numbers[4] END AS total_drug_cost,
        try_cast(trunc(numbers[5]) AS BIGINT) AS total_beneficiaries,
        file_year AS year
    FROM parsed
)
SELECT *,
    struct_pack(npi, last_org_name, first_name, city, state, specialty, brand_name, generic_name,
                total_claims, total_30day_fills, total_day_supply, total_drug_cost,
                total_beneficiaries, year) AS claim,
    try_cast(total_drug_cost AS DECIMAL(30, 6)) AS dollars,
    coalesce(regexp_full_match(npi, '[0-9]{10}'), false) AS good_npi,
    good_npi AND brand_name IS NOT NULL AND generic_name IS NOT NULL AS has_key,
    has_key AND coalesce(total_claims > 0 AND total_drug_cost >= 0, false) AS is_valid
FROM typed
