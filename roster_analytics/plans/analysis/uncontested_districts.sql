-- The districts that a party leaves out of a province and tier in which it runs.
-- uses: clean_records, request_provinces
WITH placed AS (
    SELECT DISTINCT provinsi, jenis_dapil, data_id, partai
    FROM clean_records
    JOIN request_provinces USING (data_id)
),
districts AS (
    SELECT provinsi, jenis_dapil, data_id, count(partai) AS rival_parties FROM placed GROUP BY ALL
),
parties AS (
    SELECT provinsi, jenis_dapil, partai, list(data_id) AS runs_in
    FROM placed
    WHERE partai IS NOT NULL
    GROUP BY ALL
)
SELECT partai, data_id, provinsi, jenis_dapil, len(runs_in) AS districts_run, rival_parties
FROM parties
JOIN districts USING (provinsi, jenis_dapil)
WHERE NOT list_contains(runs_in, data_id)
