-- Regency-tier lists with the seats of their district code.
-- uses: party_lists, seat_cells
WITH seats AS (
    SELECT
        'dcs_dprd/dcs_dprdkabko?kode_dapil=' || kode_dapil AS data_id,
        min(jumlah_kursi) AS jumlah_kursi
    FROM seat_cells
    WHERE reason IS NULL
    GROUP BY kode_dapil
    HAVING count(DISTINCT jumlah_kursi) = 1
)
SELECT
    substr(data_id, strpos(data_id, '=') + 1) AS kode_dapil,
    partai,
    n AS jumlah_calon,
    w AS perempuan,
    complies,
    jumlah_kursi,
    n / nullif(jumlah_kursi, 0) AS persentase_calon
FROM party_lists
LEFT JOIN seats USING (data_id)
WHERE starts_with(data_id, 'dcs_dprd/dcs_dprdkabko?kode_dapil=')
