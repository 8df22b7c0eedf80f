-- Each expected request with its last logged answer.
-- uses: request_ids
SELECT
    data_id,
    http_status,
    CASE WHEN fetch_id IS NULL THEN 'not recorded' ELSE error_text END AS error_text,
    strlen(body) AS body_bytes,
    http_status IS NOT DISTINCT FROM 200 AS succeeded
FROM request_ids
LEFT JOIN fetch_log USING (data_id)
QUALIFY row_number() OVER (PARTITION BY data_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
