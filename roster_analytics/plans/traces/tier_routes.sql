-- Each spelling of a tier with its route.
-- uses: district_routes
SELECT
    jenis_dapil,
    count(*) AS row_count,
    (SELECT min(url_dapil) FROM district_routes AS r WHERE r.jenis_dapil = c.jenis_dapil)
        AS url_dapil
FROM district_codes AS c
GROUP BY jenis_dapil
