-- The filled cells of the wide regency sheet.
SELECT * FROM (
    SELECT
        provinsi,
        kode_kabko,
        nama_kabko,
        unnest(range(1, 10))::VARCHAR AS district_no,
        unnest([
            alokasi_1, alokasi_2, alokasi_3, alokasi_4, alokasi_5,
            alokasi_6, alokasi_7, alokasi_8, alokasi_9
        ]) AS cell_text
    FROM regency_seats
)
WHERE cell_text IS NOT NULL
