SELECT * FROM quality_log
UNION ALL
SELECT stage, check_name, check_value, threshold, passed, year,
    TIMESTAMPTZ '2026-01-01 00:00:00+00'
FROM quality_report
