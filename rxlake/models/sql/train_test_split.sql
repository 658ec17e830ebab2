-- The bucket is from 32-bit Murmur3 with seed 42, each of the last two bytes being its own block.
WITH RECURSIVE bytes AS (
    SELECT npi, label, [ascii(npi[i])::HUGEINT FOR i IN range(1, 11)] AS b FROM next_year_labels
),
mixed AS (
    SELECT npi, label, 42::HUGEINT AS h,
        [b[1] + (b[2] << 8) + (b[3] << 16) + (b[4] << 24),
         b[5] + (b[6] << 8) + (b[7] << 16) + (b[8] << 24), b[9], b[10]] AS blocks
    FROM bytes
    UNION ALL
    SELECT npi, label, (((x << 13) | (x >> 19)) * 5 + 3864292196) & 4294967295, blocks[2:]
    FROM (
        SELECT *, (blocks[1] * 3432918353) & 4294967295 AS k,
            xor(h, (((k << 15) | (k >> 17)) * 461845907) & 4294967295) AS x
        FROM mixed
        WHERE len(blocks) > 0
    )
),
finished AS (
    SELECT npi, label, xor(h, 10) AS h1,
        (xor(h1, h1 >> 16) * 2246822507) & 4294967295 AS h2,
        (xor(h2, h2 >> 13) * 3266489909) & 4294967295 AS h3,
        xor(h3, h3 >> 16) AS h4,
        h4 - (h4 >> 31) * 4294967296 AS signed_hash
    FROM mixed
    WHERE len(blocks) = 0
)
SELECT npi, ((signed_hash % 100 + 100) % 100)::INTEGER AS bucket,
    CASE WHEN bucket < 20 THEN 'test' ELSE 'train' END AS split, label
FROM finished
