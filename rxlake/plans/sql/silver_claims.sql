SELECT * EXCLUDE (version, dollars, is_generic, is_vaccine, is_brand)
FROM silver_versions
WHERE version = 'loaded'
