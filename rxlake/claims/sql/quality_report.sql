WITH staged AS (
    SELECT 'before_cleaning' AS stage, * FROM typed_claims
    UNION ALL
    SELECT 'after_cleaning', * FROM silver_claims
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY stage, year, npi, brand_name, generic_name) AS nth
    FROM staged
),
measured AS (
    SELECT year, stage,
        avg((npi IS NULL)::INTEGER) AS "null_rate:npi",
        avg((brand_name IS NULL)::INTEGER) AS "null_rate:brand_name",
        avg((generic_name IS NULL)::INTEGER) AS "null_rate:generic_name",
        avg((total_claims IS NULL)::INTEGER) AS "null_rate:total_claims",
        avg((total_drug_cost IS NULL)::INTEGER) AS "null_rate:total_drug_cost",
        avg((specialty IS NULL)::INTEGER) AS "null_rate:specialty",
        count(*) FILTER (total_drug_cost < 0)::DOUBLE AS negative_cost_rows,
        count(*) FILTER (nth = 2)::DOUBLE AS duplicate_keys
    FROM numbered
    GROUP BY year, stage
),
stages AS (
    SELECT DISTINCT year, unnest(['before_cleaning', 'after_cleaning']) AS stage FROM typed_claims
),
wide AS (SELECT * FROM stages LEFT JOIN measured USING (year, stage))
SELECT year, stage, check_name, coalesce(measure, 0) AS check_value,
    CASE check_name WHEN 'null_rate:specialty' THEN 0.01 ELSE 0 END::DOUBLE AS threshold,
    check_value <= threshold AS passed
FROM wide UNPIVOT INCLUDE NULLS (measure FOR check_name IN (COLUMNS(* EXCLUDE (year, stage))))
