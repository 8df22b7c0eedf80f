-- The seat table with the cell behind each row.
-- uses: seat_cells
SELECT source_table, column_name, area_name, cell_text, jenis_dapil, dapil, kode_dapil, jumlah_kursi
FROM seat_cells
WHERE reason IS NULL
