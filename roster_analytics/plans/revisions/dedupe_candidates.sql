-- The distinct clean rows of each district's latest collection.
-- uses: clean_records
SELECT data_id, partai, dapil, no_urut, nama, jenis_kelamin, fetched_at, count(*) AS copies
FROM (SELECT * FROM clean_records QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY data_id))
GROUP BY ALL
