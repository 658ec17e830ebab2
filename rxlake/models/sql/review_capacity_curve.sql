WITH reached AS (
    SELECT row_number() OVER downwards AS flagged,
        (sum(label) OVER downwards)::BIGINT AS hits,
        sum(coalesce(next_brand_cost, 0)) OVER downwards AS cost,
        count(*) OVER () AS n,
        nullif(sum(label) OVER (), 0) AS positives
    FROM label_versions
    WHERE version = 'loaded' AND year = 2023
    WINDOW downwards AS (ORDER BY brand_cost DESC, npi)
)
SELECT capacity::INTEGER AS capacity_percent, flagged, hits, hits / flagged AS hit_rate,
    hits / positives AS recall, hits / flagged / (positives / n) AS lift,
    cost / (SELECT nullif(sum(brand_cost), 0) FROM gold_profiles WHERE year = 2024)
        AS cost_reached_share
FROM reached JOIN range(1, 101) steps(capacity) ON flagged = (n * capacity + 99) // 100
