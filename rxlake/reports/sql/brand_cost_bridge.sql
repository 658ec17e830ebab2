WITH drugs AS (
    SELECT npi, brand_name, generic_name,
        sum(dollars) FILTER (year = 2023) AS earlier, sum(dollars) FILTER (year = 2024) AS later
    FROM classified_claims
    WHERE is_brand AND year IN (2023, 2024)
    GROUP BY ALL
)
SELECT npi,
    count(*) FILTER (earlier IS NULL) AS started_drugs,
    count(*) FILTER (later IS NULL) AS dropped_drugs,
    count(*) FILTER (earlier IS NOT NULL AND later IS NOT NULL) AS continued_drugs,
    round(coalesce(sum(earlier), 0), 2)::DOUBLE AS old_cost,
    round(coalesce(sum(later) FILTER (earlier IS NULL), 0), 2)::DOUBLE AS started_cost,
    round(coalesce(sum(earlier) FILTER (later IS NULL), 0), 2)::DOUBLE AS dropped_cost,
    round(coalesce(sum(later - earlier), 0), 2)::DOUBLE AS continued_change,
    round(coalesce(sum(later), 0), 2)::DOUBLE AS new_cost
FROM drugs
GROUP BY npi
