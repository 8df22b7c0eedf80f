-- The fetches that were answered with valid JSON.
-- uses: response_outcomes
SELECT fetch_id, data_id, outcome
FROM response_outcomes
WHERE outcome NOT IN ('no_reply', 'bad_status', 'bad_json')
