WITH tested AS (
    SELECT brand_cost, label,
        row_number() OVER (ORDER BY brand_cost DESC, npi) <= (count(*) OVER () + 9) // 10 AS listed
    FROM next_year_labels JOIN train_test_split USING (npi, label)
    WHERE split = 'test'
)
SELECT count(*) AS n_test, count(*) FILTER (label = 1) AS positives,
    (SELECT avg((sign(p.brand_cost - n.brand_cost) + 1) / 2)
     FROM tested p JOIN tested n ON p.label = n.label + 1) AS auroc,
    count(*) FILTER (listed) AS flagged,
    count(*) FILTER (listed AND label = 1) AS hits,
    hits / nullif(flagged, 0) AS precision_at_top_10pct,
    sqrt(precision_at_top_10pct * (1 - precision_at_top_10pct) / flagged) AS standard_error
FROM tested
