-- Each expected request id with the least province that the district sheet gives it.
SELECT path || '?kode_dapil=' || coalesce(kode_dapil, '') AS data_id, min(provinsi) AS provinsi
FROM district_codes
JOIN (
    VALUES
        ('DPR RI', 'dcs_dpr/dcs_dpr'),
        ('DPRD PROVINSI', 'dcs_dprprov/dcs_dprprov'),
        ('DPRD KABUPATEN/KOTA', 'dcs_dprd/dcs_dprdkabko')
) AS paths (jenis_dapil, path) USING (jenis_dapil)
GROUP BY ALL
