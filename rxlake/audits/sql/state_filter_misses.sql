WITH marked AS (
    SELECT *, prscrbr_state_abrvtn = state AS exact,
        bool_or(exact) OVER (PARTITION BY year, state, npi) AS any_exact
    FROM typed_rows
    WHERE delivery = 'raw' AND is_valid AND state IS NOT NULL
)
SELECT year, state,
    count(*) FILTER (exact) AS matched_rows,
    count(*) FILTER (NOT exact) AS missed_rows,
    round(coalesce(sum(dollars) FILTER (NOT exact), 0), 2)::DOUBLE AS missed_cost,
    count(DISTINCT npi) FILTER (NOT any_exact) AS lost_prescribers,
    count(DISTINCT npi) FILTER (any_exact AND NOT exact) AS understated_prescribers
FROM marked
GROUP BY year, state
