WITH RECURSIVE drugs AS (
    SELECT brand_name, generic_name, sum(dollars) AS dollars FROM classified_claims GROUP BY ALL
),
reachable AS (
    SELECT generic_name, generic_name AS relative FROM drugs
    UNION
    SELECT r.generic_name, b.generic_name
    FROM reachable r
    JOIN drugs a ON a.generic_name = r.relative
    JOIN drugs b ON b.brand_name = a.brand_name
),
members AS (SELECT generic_name, min(relative) AS family FROM reachable GROUP BY generic_name),
families AS (
    SELECT family, count(DISTINCT generic_name) AS family_size,
        count(DISTINCT brand_name) AS family_brands, round(sum(dollars), 2)::DOUBLE AS family_cost
    FROM members JOIN drugs USING (generic_name)
    GROUP BY family
)
SELECT * FROM members JOIN families USING (family)
