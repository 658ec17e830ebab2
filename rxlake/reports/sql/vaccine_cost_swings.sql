WITH costs AS (
    SELECT npi, year,
        round(sum(dollars), 2) AS total,
        round(coalesce(sum(dollars) FILTER (is_vaccine), 0), 2) AS vaccines,
        round(coalesce(sum(dollars) FILTER (NOT is_vaccine), 0), 2) AS rest
    FROM classified_claims
    GROUP BY npi, year
)
SELECT later.npi, later.year,
    earlier.total::DOUBLE AS previous_total_cost,
    later.total::DOUBLE AS total_cost,
    (later.vaccines - earlier.vaccines)::DOUBLE AS vaccine_change,
    (later.rest - earlier.rest)::DOUBLE AS other_change
FROM costs later JOIN costs earlier ON earlier.npi = later.npi AND earlier.year = later.year - 1
WHERE abs(vaccine_change) > abs(other_change) AND abs(vaccine_change) > 0.1 * previous_total_cost
