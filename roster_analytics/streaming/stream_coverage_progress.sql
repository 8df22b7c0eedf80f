-- Expected, tried and answered request ids by tier.
-- uses: request_ids
WITH progress AS (
    SELECT data_id, count(fetch_id) AS tries, min(fetched_at) FILTER (http_status = 200) AS since
    FROM request_ids
    LEFT JOIN fetch_log USING (data_id)
    GROUP BY data_id
)
SELECT
    CASE
        WHEN contains(data_id, 'dprdkabko') THEN 'DPRD KABUPATEN/KOTA'
        WHEN regexp_matches(data_id, '(?s)dcs.dprprov') THEN 'DPRD PROVINSI'
        ELSE 'DPR RI'
    END AS jenis_dapil,
    count(*) AS expected,
    count(*) FILTER (tries > 0) AS tried,
    count(since) AS answered,
    max(since) AS last_progress_at
FROM progress
GROUP BY jenis_dapil
