SELECT g.year, count(*) AS prescribers,
    CASE WHEN g.year - 1 IN (SELECT year FROM gold_profiles)
         THEN count(*) FILTER (b.npi IS NULL) END AS entered,
    CASE WHEN g.year + 1 IN (SELECT year FROM gold_profiles)
         THEN count(*) FILTER (a.npi IS NULL) END AS leaving,
    CASE WHEN g.year + 1 IN (SELECT year FROM gold_profiles)
         THEN count(*) FILTER (a.state <> g.state) END AS moving
FROM gold_profiles g
LEFT JOIN gold_profiles b ON b.npi = g.npi AND b.year = g.year - 1
LEFT JOIN gold_profiles a ON a.npi = g.npi AND a.year = g.year + 1
GROUP BY g.year
