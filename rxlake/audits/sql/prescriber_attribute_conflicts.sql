WITH tallies AS (
    SELECT npi, year, attribute, listed, count(*) AS n
    FROM silver_claims UNPIVOT (listed FOR attribute IN (specialty, state))
    GROUP BY ALL
)
SELECT npi, year, attribute, count(*) AS n_values, sum(n)::BIGINT AS filled_rows,
    list(listed ORDER BY n DESC, listed)[1] AS chosen_value,
    max(n) AS chosen_rows,
    list(listed ORDER BY n DESC, listed)[2] AS runner_up,
    list(n ORDER BY n DESC)[2] = max(n) AS tied
FROM tallies
GROUP BY npi, year, attribute
HAVING count(*) > 1
