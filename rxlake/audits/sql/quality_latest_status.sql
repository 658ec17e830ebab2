SELECT file_year, stage, check_name,
    count(*) OVER so_far AS runs,
    count(*) FILTER (NOT passed) OVER so_far AS failures,
    checked_at AS latest_at,
    check_value AS latest_value,
    lag(check_value) OVER so_far AS previous_value,
    CASE WHEN NOT passed AND NOT lag(passed) OVER so_far THEN 'still_failing'
         WHEN NOT passed THEN 'newly_failing'
         WHEN NOT lag(passed) OVER so_far THEN 'recovered'
         ELSE 'passing' END AS status
FROM (SELECT DISTINCT * FROM quality_log)
WINDOW so_far AS (PARTITION BY file_year, stage, check_name ORDER BY checked_at)
QUALIFY lead(checked_at) OVER so_far IS NULL
