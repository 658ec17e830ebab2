SELECT year,
    count(*) AS bronze_rows,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(*) FILTER (is_valid AND nth > 1) AS duplicate_rows,
    count(*) FILTER (is_valid AND nth = 1) AS silver_rows,
    round(coalesce(sum(dollars), 0), 2)::DOUBLE AS bronze_cost,
    round(coalesce(sum(dollars) FILTER (NOT is_valid), 0), 2)::DOUBLE AS invalid_cost,
    round(coalesce(sum(dollars) FILTER (is_valid AND nth > 1), 0), 2)::DOUBLE AS duplicate_cost,
    round(coalesce(sum(dollars) FILTER (is_valid AND nth = 1), 0), 2)::DOUBLE AS silver_cost
FROM numbered_copies
GROUP BY year
