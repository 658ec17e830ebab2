WITH known AS (
    SELECT list(specialty ORDER BY specialty_idx) AS names FROM specialty_index WHERE seen
),
slots AS (
    SELECT npi, split, unnest(range(8 + len(names)))::INTEGER AS slot,
        unnest(['log_total_claims', 'log_total_cost', 'log_cost_per_claim', 'log_brand_claims',
                'log_brand_cost', 'log_distinct_drugs', 'brand_claim_share', 'brand_cost_share']
               || ['specialty=' || n FOR n IN names]) AS feature,
        unnest([log_total_claims, log_total_cost, log_cost_per_claim, log_brand_claims,
                log_brand_cost, log_distinct_drugs, brand_claim_share, brand_cost_share]
               || [(n = specialty)::DOUBLE FOR n IN names]) AS unscaled
    FROM (SELECT *, (SELECT names FROM known) AS names FROM model_features)
),
spreads AS (
    SELECT slot, stddev_samp(unscaled) AS deviation
    FROM slots
    WHERE split = 'train'
    GROUP BY slot
    HAVING min(unscaled) < max(unscaled)
)
SELECT npi, slot, split, feature, unscaled / deviation AS scaled_value
FROM slots JOIN spreads USING (slot)
WHERE unscaled <> 0
