WITH segmented AS (
    SELECT *, unnest(['all', 'specialty=' || coalesce(specialty, 'Unknown')]) AS segment
    FROM label_versions
    WHERE version = 'loaded' AND cutoff IS NOT NULL
),
ranked AS (
    SELECT year, segment, label,
        row_number() OVER (own ORDER BY brand_cost DESC, npi) <= (count(*) OVER own + 9) // 10
            AS listed,
        sum(1 - label) OVER (own ORDER BY brand_cost)
            - sum(1 - label) OVER (PARTITION BY year, segment, brand_cost) / 2 AS negatives_beaten
    FROM segmented
    WINDOW own AS (PARTITION BY year, segment)
)
SELECT year AS feature_year, segment, count(*) AS prescribers,
    count(*) FILTER (label = 1) AS positives,
    sum(label * negatives_beaten) / nullif(positives * (prescribers - positives), 0) AS auroc,
    count(*) FILTER (listed) AS flagged,
    count(*) FILTER (listed AND label = 1) AS hits,
    hits / flagged AS precision_at_top_10pct
FROM ranked
GROUP BY year, segment
