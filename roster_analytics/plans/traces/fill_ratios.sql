-- Each occurring number of candidates and of seats with its fill.
-- uses: seated_groups
SELECT candidates, jumlah_kursi, count(*) AS row_count, candidates / nullif(jumlah_kursi, 0) AS fill
FROM seated_groups
GROUP BY candidates, jumlah_kursi
