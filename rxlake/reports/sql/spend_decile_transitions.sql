WITH deciles AS (
    SELECT npi, year,
        1 + 10 * (rank() OVER (PARTITION BY year ORDER BY brand_cost) - 1)
            // count(*) OVER (PARTITION BY year) AS decile
    FROM gold_profiles
),
moves AS (
    SELECT coalesce(f.year, t.year - 1) AS from_year,
        coalesce(f.decile, 0)::INTEGER AS from_decile,
        coalesce(t.decile, 0)::INTEGER AS to_decile,
        count(*) AS prescribers
    FROM deciles f FULL JOIN deciles t ON t.npi = f.npi AND t.year = f.year + 1
    GROUP BY ALL
)
SELECT *, prescribers / sum(prescribers) OVER (PARTITION BY from_year, from_decile) AS share
FROM moves
WHERE from_year IN (SELECT year FROM deciles) AND from_year + 1 IN (SELECT year FROM deciles)
