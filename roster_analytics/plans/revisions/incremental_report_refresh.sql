-- The report computed afresh from the merged records.
-- uses: upsert_candidate_lists, clean_records, fetches, district_seats
WITH tiers AS (
    SELECT data_id, jenis_dapil FROM clean_records UNION SELECT data_id, jenis_dapil FROM fetches
),
merged_groups AS (
    SELECT
        upper(r.partai) AS partai,
        jenis_dapil,
        regexp_replace(r.dapil, 'KOTA |KAB ', '') AS dapil,
        count(no_urut) AS n,
        count(*) FILTER (jenis_kelamin IN ('LAKI-LAKI', 'LAKI - LAKI')) AS m,
        count(*) FILTER (jenis_kelamin = 'PEREMPUAN') AS w
    FROM upsert_candidate_lists AS r
    JOIN tiers USING (data_id)
    GROUP BY ALL
)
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
FROM merged_groups AS g
LEFT JOIN district_seats AS s ON s.jenis_dapil = g.jenis_dapil AND s.dapil = g.dapil
