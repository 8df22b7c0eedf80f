-- Each collected request id with its tier.
-- uses: clean_records
SELECT data_id, count(*) AS row_count, jenis_dapil FROM clean_records GROUP BY ALL
