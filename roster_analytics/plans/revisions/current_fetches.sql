-- Each district's last fetch that yields records, and when its stored rows were last collected.
-- uses: extract_candidates
SELECT DISTINCT ON (data_id) data_id, fetch_id, fetched_at, collected_at
FROM extract_candidates
LEFT JOIN (
    SELECT data_id, max(fetched_at) AS collected_at FROM candidate_records GROUP BY data_id
) USING (data_id)
ORDER BY data_id, fetched_at DESC, fetch_id DESC
