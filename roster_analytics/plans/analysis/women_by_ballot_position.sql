-- The share of women at and up to each ballot number.
-- uses: clean_records
WITH positions AS (
    SELECT
        partai,
        jenis_dapil,
        no_urut,
        count(*) AS candidates,
        count(*) FILTER (jenis_kelamin = 'PEREMPUAN') AS women
    FROM clean_records
    WHERE no_urut >= 1
    GROUP BY ALL
)
SELECT
    *,
    women / candidates AS women_share,
    sum(women) OVER so_far / sum(candidates) OVER so_far AS running_share
FROM positions
WINDOW so_far AS (PARTITION BY partai, jenis_dapil ORDER BY no_urut)
