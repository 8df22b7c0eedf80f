-- The stored records after newer responses have replaced their districts.
-- uses: extract_candidates, current_fetches
WITH newer AS (SELECT * FROM current_fetches WHERE (fetched_at > collected_at) IS NOT FALSE)
SELECT data_id, partai, dapil, no_urut, nama, jenis_kelamin, fetched_at
FROM candidate_records
ANTI JOIN newer USING (data_id)
UNION ALL
SELECT data_id, partai, dapil, no_urut, nama, jenis_kelamin, fetched_at
FROM extract_candidates
SEMI JOIN newer USING (fetch_id)
