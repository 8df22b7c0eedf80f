-- Each fetch once, with its tier.
SELECT DISTINCT ON (fetch_id)
    *,
    CASE
        WHEN contains(data_id, 'dprdkabko') THEN 'DPRD KABUPATEN/KOTA'
        WHEN regexp_matches(data_id, '(?s)dcs.dprprov') THEN 'DPRD PROVINSI'
        ELSE 'DPR RI'
    END AS jenis_dapil,
    make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date
FROM fetch_log
