-- The districts that the regency tier's route serves.
-- uses: district_routes
SELECT * FROM district_routes WHERE jenis_dapil = 'DPRD KABUPATEN/KOTA'
