-- Fill and compliance by tier and number of seats, over the groups with a single report row.
-- uses: representation_report
WITH single AS (
    SELECT * FROM representation_report
    QUALIFY count(*) OVER (PARTITION BY partai, jenis_dapil, dapil) = 1
)
SELECT
    jenis_dapil,
    jumlah_kursi,
    count(*) AS lists,
    count(*) FILTER (jumlah_calon < jumlah_kursi) AS short_lists,
    count(*) FILTER (jumlah_calon = jumlah_kursi) AS full_lists,
    count(*) FILTER (jumlah_calon > jumlah_kursi) AS overfull_lists,
    count(*) FILTER (status_keterwakilan_perempuan >= 1) AS complying_lists,
    avg(persentase_calon) AS mean_fill,
    median(persentase_calon) AS median_fill
FROM single
WHERE jumlah_kursi > 0 AND jumlah_calon > 0
GROUP BY jenis_dapil, jumlah_kursi
