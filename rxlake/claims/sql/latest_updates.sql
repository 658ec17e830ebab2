-- The winning update of each claim key.
SELECT *
FROM typed_rows
WHERE delivery = 'update' AND CASE WHEN withdrawn THEN has_key ELSE is_valid END
QUALIFY row_number() OVER (PARTITION BY year, npi, brand_name, generic_name
                           ORDER BY issued_at DESC, update_id DESC) = 1
