-- Districts with one seat row, ranked within their tier by candidates per seat.
-- uses: clean_records, district_seats
WITH single AS (
    SELECT * FROM district_seats QUALIFY count(*) OVER (PARTITION BY jenis_dapil, dapil) = 1
),
contests AS (
    SELECT
        s.*,
        count(no_urut) AS candidates,
        count(DISTINCT partai) AS parties,
        candidates / s.jumlah_kursi AS per_seat
    FROM single AS s
    JOIN clean_records AS c ON c.jenis_dapil = s.jenis_dapil AND c.seat_dapil = s.dapil
    WHERE s.jumlah_kursi > 0
    GROUP BY s.jenis_dapil, s.dapil, s.jumlah_kursi
)
SELECT *, rank() OVER (PARTITION BY jenis_dapil ORDER BY per_seat DESC) AS competition_rank
FROM contests
