-- The stored records after cleaning, with the seat table's name for their district.
SELECT
    * REPLACE (
        upper(partai) AS partai,
        CASE jenis_kelamin WHEN 'LAKI - LAKI' THEN 'LAKI-LAKI' ELSE jenis_kelamin END
            AS jenis_kelamin
    ),
    CASE
        WHEN contains(data_id, 'dprdkabko') THEN 'DPRD KABUPATEN/KOTA'
        WHEN regexp_matches(data_id, '(?s)dcs.dprprov') THEN 'DPRD PROVINSI'
        ELSE 'DPR RI'
    END AS jenis_dapil,
    regexp_replace(dapil, 'KOTA |KAB ', '') AS seat_dapil
FROM candidate_records
