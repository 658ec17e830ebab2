SELECT * FROM silver_merge_updates
