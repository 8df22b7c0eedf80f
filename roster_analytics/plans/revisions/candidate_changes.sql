-- The people who were added, removed, moved or given another gender.
-- uses: compared_rows
WITH people AS (
    SELECT * FROM compared_rows
    WHERE partai IS NOT NULL AND nama IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, data_id, partai, nama
        ORDER BY no_urut NULLS LAST, jenis_kelamin NULLS LAST
    ) = 1
)
SELECT
    data_id,
    partai,
    nama,
    CASE
        WHEN o.side IS NULL THEN 'added'
        WHEN n.side IS NULL THEN 'removed'
        WHEN o.jenis_kelamin IS DISTINCT FROM n.jenis_kelamin THEN 'gender'
        WHEN o.no_urut IS DISTINCT FROM n.no_urut THEN 'moved'
    END AS change_type,
    o.no_urut AS old_no_urut,
    n.no_urut AS new_no_urut,
    o.jenis_kelamin AS old_jenis_kelamin,
    n.jenis_kelamin AS new_jenis_kelamin
FROM (SELECT * FROM people WHERE side = 'old') AS o
FULL JOIN (SELECT * FROM people WHERE side = 'new') AS n USING (data_id, partai, nama)
WHERE change_type IS NOT NULL
