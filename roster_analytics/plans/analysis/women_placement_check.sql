-- Each list's full blocks of three ballot numbers, and those without a woman.
-- uses: clean_records, party_lists
WITH blocks AS (
    SELECT
        data_id,
        partai,
        (no_urut - 1) // 3 + 1 AS block,
        count(DISTINCT no_urut) = 3 AS is_full,
        min(no_urut) FILTER (jenis_kelamin = 'PEREMPUAN') AS woman
    FROM clean_records
    WHERE no_urut >= 1
    GROUP BY data_id, partai, block
)
SELECT
    l.data_id,
    l.partai,
    l.complies,
    count(*) FILTER (is_full) AS full_blocks,
    count(*) FILTER (is_full AND woman IS NULL) AS failing_blocks,
    min(block) FILTER (is_full AND woman IS NULL) AS first_failing_block,
    min(woman) AS first_woman
FROM party_lists AS l
LEFT JOIN blocks AS b ON b.data_id = l.data_id AND b.partai IS NOT DISTINCT FROM l.partai
GROUP BY l.data_id, l.partai, l.complies
