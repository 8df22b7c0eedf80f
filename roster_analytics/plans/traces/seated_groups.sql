-- The report's groups with each seat row that they match.
-- uses: counted_groups, district_seats
SELECT * FROM counted_groups LEFT JOIN district_seats USING (jenis_dapil, dapil)
