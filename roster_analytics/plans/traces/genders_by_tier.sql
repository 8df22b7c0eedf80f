-- Candidates, women and men in each tier.
-- uses: report_groups
SELECT jenis_dapil, sum(n)::BIGINT AS candidates, sum(w)::BIGINT AS women, sum(m)::BIGINT AS men
FROM report_groups
GROUP BY ALL
