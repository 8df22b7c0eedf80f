-- The number of distinct district names in each tier.
-- uses: clean_records
SELECT jenis_dapil, count(DISTINCT dapil) AS district_names FROM clean_records GROUP BY ALL
