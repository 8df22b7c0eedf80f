-- Each text of a seat cell with its number of seats.
-- uses: seat_cells
SELECT cell_text, count(*) AS row_count, jumlah_kursi FROM seat_cells GROUP BY ALL
