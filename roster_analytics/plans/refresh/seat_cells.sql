-- Every filled seat cell with its district, its number of seats and any reason to reject it.
-- uses: allocation_cells
WITH cells AS (
    SELECT
        'national_seats' AS source_table,
        'DPR RI' AS jenis_dapil,
        dapil AS area_name,
        jumlah_kursi AS cell_text,
        NULL::VARCHAR AS district_no,
        NULL::VARCHAR AS kode_dapil,
        NULL::VARCHAR AS row_problem
    FROM national_seats
    UNION ALL
    SELECT 'provincial_seats', 'DPRD PROVINSI', dapil, jumlah_kursi, NULL, NULL, NULL
    FROM provincial_seats
    UNION ALL
    SELECT
        'regency_seats', 'DPRD KABUPATEN/KOTA', nama_kabko, cell_text, district_no,
        kode_kabko || '0' || district_no,
        CASE
            WHEN provinsi IS NULL THEN 'no_province'
            WHEN provinsi = 'Menampilkan 1 sampai 508 dari 508 entri' THEN 'footer'
        END
    FROM allocation_cells
),
parsed AS (
    SELECT
        *,
        regexp_replace(area_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS area,
        regexp_extract(
            cell_text, '^[\t-\r\x{85}\pZ]*([+-]?[0-9]+(?:\.[0-9]+)?)[\t-\r\x{85}\pZ]*$', 1
        ) AS digits
    FROM cells
    WHERE cell_text IS NOT NULL
)
SELECT
    source_table,
    coalesce('alokasi_' || district_no, 'jumlah_kursi') AS column_name,
    area_name,
    cell_text,
    jenis_dapil,
    kode_dapil,
    CASE
        WHEN district_no IS NULL THEN area
        ELSE regexp_replace(area, 'KAB. |KOTA ', '') || ' ' || district_no
    END AS dapil,
    try_cast(round_even(try_cast(digits AS DOUBLE), 0) AS INTEGER) AS jumlah_kursi,
    coalesce(row_problem, CASE WHEN jumlah_kursi IS NULL THEN 'invalid' END) AS reason
FROM parsed
