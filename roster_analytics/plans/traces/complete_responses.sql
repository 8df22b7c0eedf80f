-- The fetches whose data array has no null or empty row.
-- uses: response_outcomes
SELECT fetch_id, data_id, payload_rows
FROM response_outcomes
WHERE payload_rows IS NOT NULL AND outcome <> 'incomplete'
