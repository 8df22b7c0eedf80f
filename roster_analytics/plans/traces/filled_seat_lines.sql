-- The lines of the two long seat tables that have a seat cell.
-- uses: seat_lines
SELECT * FROM seat_lines WHERE jumlah_kursi IS NOT NULL
