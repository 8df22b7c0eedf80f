-- The five fields of each payload element, and whether it has them all.
-- uses: payload_elements, payload_cells
WITH fields AS (
    SELECT
        *,
        regexp_replace(
            nodes[CASE WHEN cell_no IN (1, 2) THEN 2 ELSE 1 END],
            '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
        ) AS text
    FROM payload_cells
),
records AS (
    SELECT
        fetch_id,
        row_no,
        min(text) FILTER (cell_no = 0) AS partai,
        min(text) FILTER (cell_no = 1) AS dapil,
        min(try_cast(text AS BIGINT))
            FILTER (cell_no = 2 AND regexp_full_match(text, '[+-]?[0-9]+')) AS no_urut,
        min(text) FILTER (cell_no = 4) AS nama,
        min(text) FILTER (cell_no = 5) AS jenis_kelamin,
        count(text) = 5 AND no_urut IS NOT NULL AS is_sound
    FROM fields
    GROUP BY fetch_id, row_no
)
SELECT
    * EXCLUDE (element, is_sound),
    is_sound IS TRUE AS is_sound,
    coalesce(element::VARCHAR, 'null') IN ('null', '[]') AS is_blank
FROM payload_elements
LEFT JOIN records USING (fetch_id, row_no)
