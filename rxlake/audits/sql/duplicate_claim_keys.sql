SELECT year, npi, brand_name, generic_name,
    count(*) AS typed_rows,
    count(*) FILTER (nth = 1) AS versions,
    count(*) FILTER (is_valid AND nth = 1) AS silver_rows,
    round(coalesce(sum(dollars) FILTER (is_valid AND nth = 1), 0), 2)::DOUBLE AS silver_cost,
    silver_rows > 1 AS conflict
FROM numbered_copies
GROUP BY year, npi, brand_name, generic_name
HAVING count(*) > 1
