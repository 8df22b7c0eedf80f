-- The five least clean candidates.
-- uses: clean_candidates
SELECT (row_number() OVER in_order)::INTEGER AS row_no, *
FROM clean_candidates
WINDOW in_order AS (
    ORDER BY
        partai NULLS LAST, jenis_dapil, dapil NULLS LAST, no_urut NULLS LAST, nama NULLS LAST,
        jenis_kelamin NULLS LAST
)
QUALIFY row_no <= 5
