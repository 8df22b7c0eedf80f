-- The clean candidates of every fetch that yields records.
-- uses: extract_candidates, fetches
SELECT
    e.fetch_id,
    e.row_no,
    e.data_id,
    e.fetched_at,
    upper(e.partai) AS partai,
    f.jenis_dapil,
    e.dapil,
    e.no_urut,
    e.nama,
    CASE e.jenis_kelamin WHEN 'LAKI - LAKI' THEN 'LAKI-LAKI' ELSE e.jenis_kelamin END
        AS jenis_kelamin
FROM extract_candidates AS e
JOIN fetches AS f ON f.fetch_id = e.fetch_id
