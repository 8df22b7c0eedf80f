-- Totals by party and tier, by each alone, and overall.
-- uses: party_lists
WITH grains AS (
    SELECT 'party_tier' AS grain, partai, jenis_dapil, n, w, complies FROM party_lists
    UNION ALL SELECT 'party', partai, NULL, n, w, complies FROM party_lists
    UNION ALL SELECT 'tier', NULL, jenis_dapil, n, w, complies FROM party_lists
    UNION ALL SELECT 'all', NULL, NULL, n, w, complies FROM party_lists
)
SELECT
    grain,
    partai,
    jenis_dapil,
    count(*) AS lists,
    count(*) FILTER (complies) AS complying_lists,
    sum(n)::BIGINT AS candidates,
    sum(w)::BIGINT AS women,
    complying_lists / lists AS compliance_rate,
    women / candidates AS women_share
FROM grains
GROUP BY grain, partai, jenis_dapil
