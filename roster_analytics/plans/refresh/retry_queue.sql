-- The expected requests without a well-formed response.
-- uses: request_ids, fetches, response_outcomes
SELECT
    data_id,
    count(fetch_id) AS attempts,
    max(fetched_at) AS last_fetched_at,
    last(outcome ORDER BY fetched_at, fetch_id) AS last_outcome
FROM request_ids
LEFT JOIN fetches USING (data_id)
LEFT JOIN response_outcomes USING (data_id, fetch_id)
GROUP BY data_id
HAVING count(*) FILTER (outcome IN ('ok', 'empty')) = 0
