-- The published report, with the quota in whole-number arithmetic.
-- uses: report_groups, district_seats
SELECT
    g.partai,
    g.jenis_dapil,
    g.dapil,
    n::INTEGER AS jumlah_calon,
    m::INTEGER AS laki_laki,
    w::INTEGER AS perempuan,
    s.jumlah_kursi,
    n / nullif(s.jumlah_kursi, 0) AS persentase_calon,
    3 * n / 10 AS keterwakilan_perempuan,
    ((3 * n + 9) // 10)::DOUBLE AS keterwakilan_perempuan_bulat,
    (w // nullif((3 * n + 9) // 10, 0))::DOUBLE AS status_keterwakilan_perempuan
FROM report_groups AS g
LEFT JOIN district_seats AS s ON s.jenis_dapil = g.jenis_dapil AND s.dapil = g.dapil
