WITH cells AS (
    SELECT year, feature, coalesce(cell, 0) AS v
    FROM (SELECT year, COLUMNS(* EXCLUDE (npi, year, specialty, state))::DOUBLE FROM gold_profiles)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (year))))
),
yearly AS (
    SELECT year, feature, avg(v) AS mean, count(*) AS n, list(v ORDER BY v) AS sorted
    FROM cells
    GROUP BY year, feature
),
bins AS (
    SELECT c.year, c.feature, p.mean AS previous_mean, c.mean AS current_mean,
        CASE WHEN bin = 0 THEN -1 ELSE p.sorted[(p.n * bin + 9) // 10] END AS low,
        CASE WHEN bin = 9 THEN 'inf'::DOUBLE ELSE p.sorted[(p.n * (bin + 1) + 9) // 10] END AS high,
        (len([v FOR v IN p.sorted IF v > low AND v <= high]) + 0.5) / (p.n + 5) AS share_before,
        (len([v FOR v IN c.sorted IF v > low AND v <= high]) + 0.5) / (c.n + 5) AS share_now
    FROM (SELECT *, unnest(range(10)) AS bin FROM yearly) p
    JOIN yearly c ON c.feature = p.feature AND c.year = p.year + 1
)
SELECT year, feature, previous_mean, current_mean,
    sum((share_now - share_before) * ln(share_now / share_before)) AS stability_index
FROM bins
GROUP BY ALL
