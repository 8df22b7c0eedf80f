-- The distinct request ids to fetch.
-- uses: request_provinces
SELECT data_id FROM request_provinces
