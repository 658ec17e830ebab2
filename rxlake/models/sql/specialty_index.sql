WITH counted AS (
    SELECT specialty, count(*) FILTER (split = 'train') AS train_rows,
        count(*) FILTER (split = 'test') AS test_rows, train_rows > 0 AS seen
    FROM model_features
    GROUP BY specialty
)
SELECT *,
    CASE WHEN seen THEN row_number() OVER (ORDER BY train_rows DESC, specialty) - 1
         ELSE count(*) FILTER (seen) OVER () END::INTEGER AS specialty_idx
FROM counted
