-- Fetches by UTC hour and tier.
-- uses: fetches
SELECT
    fetched_at - to_microseconds(epoch_us(fetched_at) % 3600000000) AS hour_start,
    jenis_dapil,
    count(*) AS fetches,
    count(*) FILTER (http_status = 200) AS answered,
    count(*) - count(http_status) AS no_reply,
    count(*) FILTER (http_status <> 200) AS bad_status,
    avg(elapsed_ms) AS mean_ms,
    max(elapsed_ms) AS max_ms
FROM fetches
GROUP BY hour_start, jenis_dapil
