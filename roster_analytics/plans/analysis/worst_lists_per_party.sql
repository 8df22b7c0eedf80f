-- Each party's ten lists that lack the most women.
-- uses: party_lists
SELECT
    partai,
    (row_number() OVER (PARTITION BY partai ORDER BY required - w DESC, w / n, data_id))::INTEGER
        AS list_rank,
    data_id,
    n AS candidates,
    w AS women,
    required - w AS shortfall,
    count(*) OVER (PARTITION BY partai) AS failing_lists
FROM party_lists
WHERE required > w
QUALIFY list_rank <= 10
