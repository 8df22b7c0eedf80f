-- Each collected spelling of a gender with its published form.
SELECT
    jenis_kelamin,
    count(*) AS row_count,
    CASE jenis_kelamin WHEN 'LAKI - LAKI' THEN 'LAKI-LAKI' ELSE jenis_kelamin END AS cleaned
FROM candidate_records
GROUP BY ALL
