-- The rows of the district sheet that give no usable request, and whether another row does.
WITH sheet AS (
    SELECT
        *,
        trim(regexp_replace(upper(jenis_dapil), '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS tier,
        ['DPR RI', 'DPRD PROVINSI', 'DPRD KABUPATEN/KOTA'] AS served
    FROM district_codes
),
faults AS (
    SELECT
        *,
        CASE
            WHEN tier IS NULL THEN 'no_tier'
            WHEN kode_dapil IS NULL THEN 'no_code'
            WHEN jenis_dapil <> tier THEN 'misspelled_tier'
        END AS problem
    FROM sheet
    WHERE tier IS NULL OR list_contains(served, tier)
)
SELECT
    kode_dapil,
    jenis_dapil,
    nama_dapil,
    problem,
    count(*) AS row_count,
    NOT EXISTS (
        SELECT * FROM faults AS sound
        WHERE sound.problem IS NULL
            AND sound.nama_dapil IS NOT DISTINCT FROM faulty.nama_dapil
            AND sound.tier = coalesce(faulty.tier, sound.tier)
            AND sound.kode_dapil = coalesce(faulty.kode_dapil, sound.kode_dapil)
    ) AS is_lost
FROM faults AS faulty
WHERE problem IS NOT NULL
GROUP BY kode_dapil, jenis_dapil, nama_dapil, problem, tier
