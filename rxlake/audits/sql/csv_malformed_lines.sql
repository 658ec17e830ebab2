SELECT file_name, line_no, file_year,
    CASE WHEN line_text = header_text THEN 'repeated_header'
         WHEN regexp_full_match(written[-1], '"([^"]|"")*') THEN 'unclosed_quote'
         WHEN len(fields) < len(names) THEN 'too_few_fields'
         WHEN len(fields) > len(names) THEN 'too_many_fields' END AS problem,
    len(fields)::INTEGER AS n_fields, len(names)::INTEGER AS expected_fields, line_text
FROM csv_lines
WHERE is_data AND problem IS NOT NULL
