SELECT row_number() OVER (ORDER BY checked_at DESC, file_year, stage, check_name) AS row_no, *
FROM quality_log
WHERE file_year IN (2023, 2024)
