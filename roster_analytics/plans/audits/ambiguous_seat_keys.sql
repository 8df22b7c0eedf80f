-- District names with several seat rows, and the candidates that they pool.
-- uses: district_seats, clean_records
WITH ambiguous AS (
    SELECT
        jenis_dapil,
        dapil,
        count(*) AS seat_rows,
        min(jumlah_kursi) AS min_seats,
        max(jumlah_kursi) AS max_seats
    FROM district_seats
    WHERE dapil IS NOT NULL
    GROUP BY ALL
    HAVING seat_rows >= 2
)
SELECT
    a.*,
    count(DISTINCT c.data_id) AS pooled_requests,
    count(DISTINCT c.partai) + max((c.data_id IS NOT NULL AND c.partai IS NULL)::BIGINT)
        AS report_groups,
    report_groups * (a.seat_rows - 1) AS extra_rows
FROM ambiguous AS a
LEFT JOIN clean_records AS c ON c.jenis_dapil = a.jenis_dapil AND c.seat_dapil = a.dapil
GROUP BY a.jenis_dapil, a.dapil, a.seat_rows, a.min_seats, a.max_seats
