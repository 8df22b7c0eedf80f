-- The verdict of each list in each district's last fetch that yields records.
-- uses: stream_candidate_ingest
SELECT
    data_id,
    partai,
    fetch_id,
    fetched_at,
    count(*) AS candidates,
    count(*) FILTER (jenis_kelamin = 'PEREMPUAN') AS women,
    (3 * candidates + 9) // 10 AS required,
    women >= required AS complies
FROM stream_candidate_ingest
GROUP BY data_id, partai, fetch_id, fetched_at
QUALIFY rank() OVER (PARTITION BY data_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
