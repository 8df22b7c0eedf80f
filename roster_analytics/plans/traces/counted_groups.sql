-- The report's groups with their counts.
-- uses: report_groups
SELECT partai, jenis_dapil, dapil, n AS candidates, w AS women, m AS men FROM report_groups
