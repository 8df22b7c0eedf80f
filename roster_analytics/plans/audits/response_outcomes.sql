-- One outcome per fetch.
-- uses: payloads, payload_records
SELECT
    fetch_id,
    data_id,
    CASE
        WHEN http_status IS NULL THEN 'no_reply'
        WHEN http_status <> 200 THEN 'bad_status'
        WHEN document IS NULL THEN 'bad_json'
        WHEN elements IS NULL THEN 'no_data'
        WHEN len(elements) = 0 THEN 'empty'
        WHEN any_blank THEN 'incomplete'
        WHEN NOT all_sound THEN 'malformed'
        ELSE 'ok'
    END AS outcome,
    len(elements)::INTEGER AS payload_rows
FROM payloads
LEFT JOIN (
    SELECT fetch_id, bool_or(is_blank) AS any_blank, bool_and(is_sound) AS all_sound
    FROM payload_records
    GROUP BY fetch_id
) USING (fetch_id)
