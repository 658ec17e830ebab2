WITH next_year AS (SELECT npi, brand_cost AS next_cost FROM gold_profiles WHERE year = 2024),
cutoffs AS (
    SELECT top_percent,
        list(next_cost ORDER BY next_cost)[((100 - top_percent) * count(*) + 99) // 100] AS cutoff
    FROM (SELECT *, unnest([1, 2, 5, 10, 20]) AS top_percent FROM next_year)
    GROUP BY top_percent
),
labelled AS (
    SELECT *, coalesce(next_cost > cutoff, false)::INTEGER AS label
    FROM (SELECT *, unnest([1, 2, 5, 10, 20]) AS top_percent FROM gold_profiles WHERE year = 2023)
    LEFT JOIN next_year USING (npi)
    LEFT JOIN cutoffs USING (top_percent)
),
ranked AS (
    SELECT top_percent, cutoff, label,
        row_number() OVER (own ORDER BY brand_cost DESC, npi)
            <= (top_percent * count(*) OVER own + 99) // 100 AS listed,
        sum(1 - label) OVER (own ORDER BY brand_cost)
            - sum(1 - label) OVER (PARTITION BY top_percent, brand_cost) / 2 AS negatives_beaten
    FROM labelled
    WINDOW own AS (PARTITION BY top_percent)
)
SELECT top_percent, cutoff, count(*) AS prescribers,
    count(*) FILTER (label = 1) AS positives,
    sum(label * negatives_beaten) / nullif(positives * (prescribers - positives), 0) AS auroc,
    count(*) FILTER (listed) AS flagged,
    count(*) FILTER (listed AND label = 1) AS hits,
    hits / flagged AS precision_at_top
FROM ranked
GROUP BY top_percent, cutoff
