-- Expected and collected request ids side by side.
-- uses: request_ids
SELECT
    coalesce(r.data_id, c.data_id) AS data_id,
    CASE
        WHEN c.data_id IS NULL THEN 'missing'
        WHEN r.data_id IS NULL THEN 'unexpected'
        ELSE 'covered'
    END AS coverage,
    count(c.data_id) AS records,
    count(DISTINCT c.fetched_at) AS collections,
    count(DISTINCT c.dapil) AS district_names
FROM request_ids AS r
FULL JOIN candidate_records AS c ON c.data_id = r.data_id
GROUP BY r.data_id, c.data_id
