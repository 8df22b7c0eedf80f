-- The records of the fetches in which every row is sound.
-- uses: fetches, payload_records
SELECT fetch_id, row_no, data_id, fetched_at, partai, dapil, no_urut, nama, jenis_kelamin
FROM payload_records
JOIN fetches USING (fetch_id)
QUALIFY bool_and(is_sound) OVER (PARTITION BY fetch_id)
