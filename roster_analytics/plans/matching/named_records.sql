-- The clean records whose name holds a letter, with the key that names are compared by.
-- uses: clean_records
SELECT
    *,
    trim(regexp_replace(upper(split_part(nama, ',', 1)), '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS name_key
FROM clean_records
WHERE regexp_matches(name_key, '\pL')
