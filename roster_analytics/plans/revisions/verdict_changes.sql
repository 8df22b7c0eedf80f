-- The lists whose verdict differs between the old and the new rows.
-- uses: compared_rows
WITH verdicts AS (
    SELECT
        side,
        data_id,
        partai,
        count(no_urut) AS n,
        count(*) FILTER (jenis_kelamin = 'PEREMPUAN') AS w,
        CASE WHEN n = 0 THEN 'absent' WHEN 10 * w >= 3 * n THEN 'complies' ELSE 'fails' END
            AS verdict
    FROM compared_rows
    GROUP BY side, data_id, partai
)
SELECT
    data_id,
    partai,
    coalesce(min(n) FILTER (side = 'old'), 0) AS old_candidates,
    coalesce(min(w) FILTER (side = 'old'), 0) AS old_women,
    coalesce(min(verdict) FILTER (side = 'old'), 'absent') AS old_verdict,
    coalesce(min(n) FILTER (side = 'new'), 0) AS new_candidates,
    coalesce(min(w) FILTER (side = 'new'), 0) AS new_women,
    coalesce(min(verdict) FILTER (side = 'new'), 'absent') AS new_verdict
FROM verdicts
GROUP BY data_id, partai
HAVING old_verdict <> new_verdict
