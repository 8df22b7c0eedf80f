-- The filled seat cells that give no seat row.
-- uses: seat_cells
SELECT source_table, column_name, area_name, cell_text, reason
FROM seat_cells
WHERE reason IS NOT NULL
