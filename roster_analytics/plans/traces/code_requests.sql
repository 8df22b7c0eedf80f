-- Each tier and code with its request id.
SELECT
    jenis_dapil,
    kode_dapil,
    count(*) AS row_count,
    CASE jenis_dapil
        WHEN 'DPR RI' THEN 'dcs_dpr/dcs_dpr'
        WHEN 'DPRD PROVINSI' THEN 'dcs_dprprov/dcs_dprprov'
        WHEN 'DPRD KABUPATEN/KOTA' THEN 'dcs_dprd/dcs_dprdkabko'
    END || '?kode_dapil=' || coalesce(kode_dapil, '') AS data_id
FROM district_codes
GROUP BY jenis_dapil, kode_dapil
