-- The old and the new clean rows of each district that is stored and has a newer response.
-- uses: clean_records, stream_candidate_ingest, current_fetches
WITH revised AS (SELECT * FROM current_fetches WHERE fetched_at > collected_at)
SELECT 'old' AS side, c.data_id, partai, no_urut, nama, jenis_kelamin
FROM clean_records AS c
JOIN revised AS r ON r.data_id = c.data_id AND r.collected_at = c.fetched_at
UNION ALL
SELECT 'new', data_id, partai, no_urut, nama, jenis_kelamin
FROM stream_candidate_ingest
SEMI JOIN revised USING (fetch_id)
