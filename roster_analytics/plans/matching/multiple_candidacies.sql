-- The name keys that stand on two or more lists.
-- uses: named_records
SELECT
    name_key,
    count(DISTINCT (data_id, partai)) AS lists,
    count(DISTINCT data_id) AS districts,
    count(DISTINCT partai) AS parties,
    count(DISTINCT jenis_kelamin) FILTER (jenis_kelamin IN ('LAKI-LAKI', 'PEREMPUAN')) = 2
        AS gender_conflict
FROM named_records
GROUP BY name_key
HAVING lists >= 2
