SELECT * EXCLUDE (version),
    EXISTS (SELECT 1 FROM latest_updates u WHERE u.npi = g.npi AND u.year = g.year) AS refreshed
FROM gold_versions g
WHERE version = 'updated'
