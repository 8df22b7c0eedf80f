-- Each regency or city and district number with the district's name.
-- uses: seat_cells
SELECT area_name AS nama_kabko, column_name[-1] AS district_no, count(*) AS row_count, dapil
FROM seat_cells
WHERE source_table = 'regency_seats'
GROUP BY ALL
