-- Each slot's unbroken runs of snapshots with one holder.
-- uses: stream_candidate_ingest
WITH timeline AS (
    SELECT fetch_id, row_number() OVER in_order AS step, lead(fetched_at) OVER in_order AS next_at
    FROM (SELECT DISTINCT data_id, fetch_id, fetched_at FROM stream_candidate_ingest)
    WINDOW in_order AS (PARTITION BY data_id ORDER BY fetched_at, fetch_id)
),
holders AS (
    SELECT * FROM stream_candidate_ingest JOIN timeline USING (fetch_id)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY fetch_id, partai, no_urut)
),
runs AS (
    SELECT *, step - row_number() OVER same_holder AS run
    FROM holders
    WINDOW same_holder AS (PARTITION BY data_id, partai, no_urut, nama, jenis_kelamin ORDER BY step)
)
SELECT
    data_id,
    partai,
    no_urut,
    first(fetch_id ORDER BY step) AS first_fetch_id,
    nama,
    jenis_kelamin,
    min(fetched_at) AS valid_from,
    list(next_at ORDER BY step)[-1] AS valid_to,
    count(*) AS snapshots
FROM runs
GROUP BY data_id, partai, no_urut, nama, jenis_kelamin, run
