WITH ranked AS (
    SELECT f.year AS from_year, t.year AS to_year, f.brand_cost AS x, t.brand_cost AS y,
        rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x) AS twice_x_rank,
        rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y) AS twice_y_rank
    FROM gold_profiles f JOIN gold_profiles t ON t.npi = f.npi AND f.year < t.year
    WINDOW pair AS (PARTITION BY f.year, t.year)
)
SELECT from_year, to_year, count(*) AS prescribers,
    CASE WHEN min(x) < max(x) AND min(y) < max(y)
         THEN corr(twice_x_rank, twice_y_rank) END AS rank_correlation,
    CASE WHEN min(x) < max(x) AND min(y) < max(y)
         THEN corr(ln(1 + x), ln(1 + y)) END AS log_correlation
FROM ranked
GROUP BY from_year, to_year
