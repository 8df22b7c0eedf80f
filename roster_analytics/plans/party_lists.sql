-- One party's candidates under one request id, if any of them has a ballot number.
-- uses: clean_records
SELECT
    data_id,
    partai,
    jenis_dapil,
    count(no_urut) AS n,
    count(*) FILTER (jenis_kelamin = 'PEREMPUAN') AS w,
    count(*) - count(*) FILTER (jenis_kelamin IN ('PEREMPUAN', 'LAKI-LAKI')) AS u,
    (3 * n + 9) // 10 AS required,
    10 * w >= 3 * n AS complies
FROM clean_records
GROUP BY data_id, partai, jenis_dapil
HAVING n > 0
