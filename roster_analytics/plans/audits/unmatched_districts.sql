-- The districts of either side that the other lacks.
-- uses: district_seats, clean_records
WITH listed AS (SELECT jenis_dapil, seat_dapil AS dapil FROM clean_records)
SELECT 'no_seats' AS problem, jenis_dapil, dapil, count(*) AS row_count
FROM listed
ANTI JOIN district_seats USING (jenis_dapil, dapil)
GROUP BY jenis_dapil, dapil
UNION ALL
SELECT 'no_candidates', jenis_dapil, dapil, count(*)
FROM district_seats
ANTI JOIN listed USING (jenis_dapil, dapil)
GROUP BY jenis_dapil, dapil
