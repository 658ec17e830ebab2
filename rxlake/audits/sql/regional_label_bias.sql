SELECT npi, r.label AS regional_label, n.label AS national_label,
    r.cutoff AS regional_cutoff, n.cutoff AS national_cutoff,
    r.next_brand_cost IS NULL AND n.next_brand_cost IS NOT NULL AS left_region
FROM label_versions r JOIN label_versions n USING (npi, year)
WHERE year = 2023 AND r.version = 'regional' AND n.version = 'loaded'
