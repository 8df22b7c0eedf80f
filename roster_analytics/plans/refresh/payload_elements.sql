-- The elements of each data array, numbered from 1.
-- uses: payloads
SELECT fetch_id, generate_subscripts(elements, 1)::INTEGER AS row_no, unnest(elements) AS element
FROM payloads
