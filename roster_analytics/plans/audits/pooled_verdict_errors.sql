-- The pieces of a report group whose own verdict differs from the group's.
-- uses: clean_records
WITH pieces AS (
    SELECT
        data_id,
        partai,
        seat_dapil AS dapil,
        jenis_dapil,
        count(no_urut) AS candidates,
        count(*) FILTER (jenis_kelamin = 'PEREMPUAN') AS women
    FROM clean_records
    GROUP BY data_id, partai, seat_dapil, jenis_dapil
)
SELECT
    *,
    10 * women >= 3 * candidates AS complies,
    (sum(candidates) OVER pool)::BIGINT AS pooled_candidates,
    (sum(women) OVER pool)::BIGINT AS pooled_women,
    count(*) OVER pool AS pooled_requests
FROM pieces
WINDOW pool AS (PARTITION BY partai, jenis_dapil, dapil)
QUALIFY candidates > 0 AND complies <> (10 * pooled_women >= 3 * pooled_candidates)
