SELECT * EXCLUDE (version) FROM gold_versions WHERE version = 'loaded'
