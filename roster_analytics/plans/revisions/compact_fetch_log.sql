-- Each district's runs of consecutive answers with an equal body.
-- uses: fetches
WITH marked AS (
    SELECT
        data_id,
        fetch_id,
        fetched_at,
        strlen(body) AS body_bytes,
        body IS DISTINCT FROM lag(body) OVER (PARTITION BY data_id ORDER BY fetched_at, fetch_id)
            AS is_new
    FROM fetches
    WHERE http_status = 200 AND body IS NOT NULL
),
numbered AS (
    SELECT *, (count(*) FILTER (is_new) OVER so_far)::INTEGER AS version_no
    FROM marked
    WINDOW so_far AS (PARTITION BY data_id ORDER BY fetched_at, fetch_id)
)
SELECT
    data_id,
    version_no,
    min(fetch_id) FILTER (is_new) AS first_fetch_id,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen,
    count(*) AS fetches,
    body_bytes
FROM numbered
GROUP BY data_id, version_no, body_bytes
