WITH per_prescriber AS (
    SELECT year, npi,
        sum(dollars) FILTER (is_vaccine) AS vaccines,
        sum(dollars) FILTER (is_vaccine AND NOT is_generic) AS branded_vaccines,
        sum(dollars) FILTER (NOT is_generic) AS branded
    FROM classified_claims
    GROUP BY year, npi
)
SELECT year, count(*) AS prescribers, count(vaccines) AS vaccine_prescribers,
    round(coalesce(sum(vaccines), 0), 2)::DOUBLE AS vaccine_cost,
    round(coalesce(sum(branded_vaccines), 0), 2)::DOUBLE / nullif(round(sum(branded), 2), 0)
        AS share_of_non_generic_cost,
    first(npi ORDER BY round(vaccines, 2) DESC, npi) FILTER (vaccines IS NOT NULL) AS top_npi,
    round(max(vaccines), 2)::DOUBLE / nullif(vaccine_cost, 0) AS top_share
FROM per_prescriber
GROUP BY year
