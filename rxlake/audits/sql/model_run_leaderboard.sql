WITH best AS (
    SELECT feature_year, label_year, states, model_name,
        count(*) OVER model AS runs, avg(auroc) OVER model AS mean_auroc,
        run_id AS best_run_id, precision_at_top_10pct AS best_precision, auroc AS best_run_auroc
    FROM model_runs
    WHERE model_name IS NOT NULL AND feature_year IS NOT NULL AND label_year IS NOT NULL
        AND states IS NOT NULL AND auroc BETWEEN 0 AND 1 AND precision_at_top_10pct BETWEEN 0 AND 1
    WINDOW model AS (PARTITION BY feature_year, label_year, states, model_name)
    QUALIFY row_number() OVER (model ORDER BY precision_at_top_10pct DESC, auroc DESC, run_id) = 1
)
SELECT best.*, best.best_precision - baseline.best_precision AS gain_over_baseline
FROM best
LEFT JOIN (SELECT * FROM best WHERE model_name = 'baseline') baseline
    USING (feature_year, label_year, states)
