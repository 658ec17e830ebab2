WITH once AS (SELECT DISTINCT ON (update_id) * FROM typed_rows WHERE delivery = 'update')
SELECT make_timestamp(epoch_us(issued_at))::DATE AS issue_date, year,
    count(*) AS updates,
    count(*) FILTER (withdrawn) AS withdrawals,
    count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 86400000000) AS late_updates,
    count(*) FILTER (NOT withdrawn AND NOT is_valid) AS invalid_rows,
    count(*) FILTER (NOT withdrawn AND total_drug_cost < 0) AS negative_cost_rows,
    coalesce(avg((specialty IS NULL)::INTEGER) FILTER (NOT withdrawn), 0) AS specialty_null_rate,
    invalid_rows = 0 AND specialty_null_rate <= 0.01 AS passed
FROM once
GROUP BY issue_date, year
