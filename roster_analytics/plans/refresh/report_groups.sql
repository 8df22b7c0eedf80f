-- Candidates, men and women by party, tier and the seat table's name for the district.
-- uses: clean_records
SELECT
    partai,
    jenis_dapil,
    seat_dapil AS dapil,
    count(no_urut) AS n,
    count(*) FILTER (jenis_kelamin = 'LAKI-LAKI') AS m,
    count(*) FILTER (jenis_kelamin = 'PEREMPUAN') AS w
FROM clean_records
GROUP BY partai, jenis_dapil, seat_dapil
