-- Each code and tier once, with its route.
SELECT DISTINCT kode_dapil, jenis_dapil, url_dapil
FROM district_codes
LEFT JOIN (
    VALUES
        ('DPR RI', 'dcs_dpr'),
        ('DPRD PROVINSI', 'dcs_dprprov'),
        ('DPRD KABUPATEN/KOTA', 'dcs_dprdkabko')
) AS routes (jenis_dapil, url_dapil) USING (jenis_dapil)
