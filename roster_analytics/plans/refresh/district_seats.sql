-- One row per valid seat cell.
-- uses: seat_cells
SELECT jenis_dapil, dapil, jumlah_kursi FROM seat_cells WHERE reason IS NULL
