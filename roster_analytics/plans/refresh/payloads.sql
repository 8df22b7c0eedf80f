-- Each fetch with its body as JSON, and the elements of that body's data array.
-- uses: fetches
SELECT
    * EXCLUDE (body),
    CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document,
    CASE
        WHEN json_type(document, '$.data') = 'ARRAY' THEN json_extract(document, '$.data[*]')
    END AS elements
FROM fetches
