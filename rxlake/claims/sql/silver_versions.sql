-- Classified silver rows as first loaded, of the region alone, after the reissue and after updates.
WITH good AS (SELECT * FROM typed_rows WHERE is_valid),
versions AS (
    SELECT 'loaded' AS version, claim, dollars FROM good WHERE delivery = 'raw'
    UNION
    SELECT 'regional', claim, dollars FROM good
    WHERE delivery = 'raw' AND prscrbr_state_abrvtn IN ('CT', 'RI', 'DE')
    UNION
    SELECT 'reissued', claim, dollars FROM good
    WHERE delivery = CASE WHEN year IN (SELECT file_year FROM reissued_claims)
                          THEN 'reissue' ELSE 'raw' END
    UNION
    SELECT 'updated', claim, dollars
    FROM good ANTI JOIN latest_updates USING (year, npi, brand_name, generic_name)
    WHERE delivery = 'raw'
    UNION
    SELECT 'updated', claim, dollars FROM latest_updates WHERE NOT withdrawn
)
SELECT *,
    brand_name = generic_name AS is_generic,
    regexp_matches(generic_name, 'ANTIGEN|AS01')
        OR list_has_any(regexp_extract_all(generic_name, '[\pL\p{Nd}_]+'),
                        ['VAC', 'VACC', 'VACINE', 'VACCINE', 'TOX', 'TOXOID', 'TOXOIDS'])
        AS is_vaccine,
    NOT is_generic AND NOT is_vaccine AS is_brand
FROM (SELECT version, claim.*, dollars FROM versions)
