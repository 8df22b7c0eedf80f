-- The exact number of records of each name key, which the frequent-item sketches estimate.
-- uses: named_records
SELECT name_key, count(*) AS records FROM named_records GROUP BY name_key
