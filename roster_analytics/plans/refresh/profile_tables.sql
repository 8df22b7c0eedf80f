-- The columns, row counts and null counts of the five derived tables.
-- uses: district_routes, request_ids, district_seats, clean_candidates, representation_report
WITH stages AS (
    SELECT
        'district_routes' AS stage,
        count(*) AS row_count,
        [count(kode_dapil), count(jenis_dapil), count(url_dapil)] AS filled,
        ['kode_dapil string', 'jenis_dapil string', 'url_dapil string'] AS fields
    FROM district_routes
    UNION ALL
    SELECT 'request_ids', count(*), [count(data_id)], ['data_id string'] FROM request_ids
    UNION ALL
    SELECT
        'district_seats',
        count(*),
        [count(jenis_dapil), count(dapil), count(jumlah_kursi)],
        ['jenis_dapil string', 'dapil string', 'jumlah_kursi int']
    FROM district_seats
    UNION ALL
    SELECT
        'clean_candidates',
        count(*),
        [
            count(partai), count(jenis_dapil), count(dapil), count(no_urut), count(nama),
            count(jenis_kelamin)
        ],
        [
            'partai string', 'jenis_dapil string', 'dapil string', 'no_urut bigint', 'nama string',
            'jenis_kelamin string'
        ]
    FROM clean_candidates
    UNION ALL
    SELECT
        'representation_report',
        count(*),
        [
            count(partai), count(jenis_dapil), count(dapil), count(jumlah_calon), count(laki_laki),
            count(perempuan), count(jumlah_kursi), count(persentase_calon),
            count(keterwakilan_perempuan), count(keterwakilan_perempuan_bulat),
            count(status_keterwakilan_perempuan)
        ],
        [
            'partai string', 'jenis_dapil string', 'dapil string', 'jumlah_calon int',
            'laki_laki int', 'perempuan int', 'jumlah_kursi int', 'persentase_calon double',
            'keterwakilan_perempuan double', 'keterwakilan_perempuan_bulat double',
            'status_keterwakilan_perempuan double'
        ]
    FROM representation_report
)
SELECT
    stage,
    split_part(unnest(fields), ' ', 1) AS column_name,
    generate_subscripts(fields, 1)::INTEGER AS column_no,
    split_part(unnest(fields), ' ', 2) AS data_type,
    row_count,
    row_count - unnest(filled) AS null_count
FROM stages
