WITH keyed AS (
    SELECT version, year, npi, brand_name, generic_name,
        list_sort(list((last_org_name, first_name, city, state, specialty, total_claims,
                        total_30day_fills, total_day_supply, total_drug_cost,
                        total_beneficiaries))) AS content,
        count(*) AS n, sum(total_claims)::BIGINT AS claims, round(sum(dollars), 2)::DOUBLE AS cost
    FROM silver_versions
    GROUP BY version, year, npi, brand_name, generic_name
),
o AS (SELECT * FROM keyed WHERE version = 'loaded'),
r AS (SELECT * FROM keyed WHERE version = 'reissued')
SELECT year, npi, brand_name, generic_name,
    CASE WHEN o.n IS NULL THEN 'added' WHEN r.n IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    coalesce(o.n, 0) AS old_rows, coalesce(r.n, 0) AS new_rows,
    coalesce(o.claims, 0) AS old_claims, coalesce(r.claims, 0) AS new_claims,
    coalesce(o.cost, 0) AS old_cost, coalesce(r.cost, 0) AS new_cost
FROM o FULL JOIN r USING (year, npi, brand_name, generic_name)
WHERE o.content IS DISTINCT FROM r.content
