-- Each line that is not blank, split into fields, beside the header of its file.
WITH split AS (
    SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS written
    FROM claim_files
    WHERE trim(line_text, ' ') <> ''
),
unquoted AS (
    SELECT *,
        [CASE WHEN f[1] = '"' THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
              ELSE f END
         FOR f IN written] AS fields
    FROM split
)
SELECT *,
    line_no > first(line_no) OVER file AS is_data,
    first(line_text) OVER file AS header_text,
    first([lower(f) FOR f IN fields]) OVER file AS names
FROM unquoted
WINDOW file AS (PARTITION BY file_year, file_name ORDER BY line_no)
