-- District names seen against requests expected.
-- uses: request_ids
SELECT *, seen - expected AS diff
FROM (
    SELECT
        (SELECT count(DISTINCT dapil) FROM candidate_records) AS seen,
        (SELECT count(*) FROM request_ids) AS expected
)
