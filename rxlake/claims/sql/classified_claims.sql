SELECT * EXCLUDE (version) FROM silver_versions WHERE version = 'loaded'
