WITH results AS (
    SELECT *,
        min(checked_at) FILTER (passed)
            OVER (PARTITION BY file_year, stage, check_name ORDER BY checked_at DESC) AS next_pass
    FROM (SELECT DISTINCT * FROM quality_log)
)
SELECT file_year, stage, check_name,
    min(checked_at) AS first_failed_at, max(checked_at) AS last_failed_at,
    count(*) AS failed_runs, max(check_value) AS worst_value, next_pass AS recovered_at
FROM results
WHERE NOT passed
GROUP BY file_year, stage, check_name, next_pass
