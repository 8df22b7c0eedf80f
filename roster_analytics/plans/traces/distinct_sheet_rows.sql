-- Each row of the district sheet with its number of copies.
SELECT kode_dapil, jenis_dapil, nama_dapil, provinsi, wilayah, count(*) AS row_count
FROM district_codes
GROUP BY ALL
