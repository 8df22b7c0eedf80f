-- Each collected district name with its name in the seat table.
-- uses: clean_records
SELECT dapil, count(*) AS row_count, seat_dapil FROM clean_records GROUP BY ALL
