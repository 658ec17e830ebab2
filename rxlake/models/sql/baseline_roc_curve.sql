SELECT DISTINCT round(brand_cost * 100)::BIGINT AS threshold_cents,
    count(*) FILTER (label = 1) OVER downwards AS true_positives,
    count(*) FILTER (label = 0) OVER downwards AS false_positives,
    true_positives / nullif(sum(label) OVER (), 0) AS true_positive_rate,
    false_positives / nullif(sum(1 - label) OVER (), 0) AS false_positive_rate,
    true_positives / (true_positives + false_positives) AS precision_at_threshold
FROM next_year_labels
WINDOW downwards AS (ORDER BY brand_cost DESC)
