WITH top AS (
    SELECT * FROM gold_profiles JOIN brand_cost_cutoffs USING (year) WHERE brand_cost > cutoff
)
SELECT t.npi, t.year, t.specialty, t.brand_cost, b.brand_cost AS previous_brand_cost,
    CASE WHEN EXISTS (SELECT 1 FROM top e WHERE e.npi = t.npi AND e.year < t.year) THEN 'returning'
         WHEN b.npi IS NULL THEN 'newcomer'
         ELSE 'riser' END AS entry_type
FROM top t LEFT JOIN gold_profiles b ON b.npi = t.npi AND b.year = t.year - 1
WHERE t.year - 1 IN (SELECT year FROM gold_profiles)
    AND NOT EXISTS (SELECT 1 FROM top e WHERE e.npi = t.npi AND e.year = t.year - 1)
