-- The published candidate table.
-- uses: clean_records
SELECT partai, jenis_dapil, dapil, no_urut, nama, jenis_kelamin FROM clean_records
