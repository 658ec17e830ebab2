WITH filled AS (SELECT * REPLACE (coalesce(specialty, 'Unknown') AS specialty) FROM gold_profiles),
medians AS (
    SELECT year, specialty,
        list(brand_cost ORDER BY brand_cost)[(count(*) + 1) // 2] AS peer_median_cost
    FROM filled
    GROUP BY year, specialty
)
SELECT npi, year, specialty, brand_cost,
    count(*) OVER peer AS peers,
    rank() OVER (peer ORDER BY brand_cost DESC) AS peer_rank,
    percent_rank() OVER (peer ORDER BY brand_cost) AS peer_percentile,
    peer_median_cost, brand_claim_share,
    sum(brand_claims) OVER peer / sum(total_claims) OVER peer AS peer_brand_claim_share
FROM filled JOIN medians USING (year, specialty)
WINDOW peer AS (PARTITION BY year, specialty)
