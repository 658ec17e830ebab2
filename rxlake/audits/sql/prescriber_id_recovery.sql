WITH listed AS (
    SELECT *, struct_pack(year, last_org_name, first_name, city, state) AS listing
    FROM typed_rows
    WHERE delivery = 'raw' AND brand_name IS NOT NULL AND generic_name IS NOT NULL
        AND total_claims > 0 AND total_drug_cost >= 0
),
owners AS (
    SELECT listing, count(DISTINCT npi) AS ids, min(npi) AS lowest_id
    FROM listed
    WHERE good_npi
    GROUP BY listing
)
SELECT year, last_org_name, first_name, city, state, npi AS delivered_npi,
    count(*) AS rejected_rows,
    round(sum(dollars), 2)::DOUBLE AS rejected_cost,
    coalesce(ids, 0) AS candidates,
    CASE WHEN ids = 1 AND last_org_name IS NOT NULL THEN lowest_id END AS suggested_npi
FROM listed LEFT JOIN owners ON listed.listing IS NOT DISTINCT FROM owners.listing
WHERE NOT good_npi
GROUP BY ALL
