-- Provinces ranked within each tier by their share of women.
-- uses: party_lists, request_provinces
WITH totals AS (
    SELECT
        provinsi,
        jenis_dapil,
        count(DISTINCT data_id) AS districts,
        count(*) AS lists,
        count(*) FILTER (complies) AS complying_lists,
        sum(n)::BIGINT AS candidates,
        sum(w)::BIGINT AS women,
        women / candidates AS women_share
    FROM party_lists
    LEFT JOIN request_provinces USING (data_id)
    GROUP BY provinsi, jenis_dapil
)
SELECT *, CASE WHEN provinsi IS NOT NULL THEN rank() OVER in_tier END::INTEGER AS share_rank
FROM totals
WINDOW in_tier AS (PARTITION BY jenis_dapil, provinsi IS NULL ORDER BY women_share DESC)
