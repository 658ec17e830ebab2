WITH counting AS (
    SELECT year, npi, brand_name, generic_name, claim, update_id, issued_at, withdrawn
    FROM typed_rows
    WHERE delivery = 'update' AND CASE WHEN withdrawn THEN has_key ELSE is_valid END
    QUALIFY row_number() OVER (PARTITION BY year, npi, brand_name, generic_name, issued_at
                               ORDER BY update_id DESC) = 1
),
firsts AS (
    SELECT year, npi, brand_name, generic_name, min(issued_at) AS valid_to
    FROM counting
    GROUP BY ALL
)
SELECT claim.*, update_id, issued_at AS valid_from,
    lead(issued_at) OVER (PARTITION BY year, npi, brand_name, generic_name ORDER BY issued_at)
        AS valid_to
FROM counting
QUALIFY NOT withdrawn
UNION ALL
SELECT silver_claims.*, NULL, NULL, valid_to
FROM silver_claims LEFT JOIN firsts USING (year, npi, brand_name, generic_name)
