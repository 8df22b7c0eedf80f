-- Every party list with its counts and measures.
-- uses: party_lists
SELECT
    data_id,
    partai,
    n AS candidates,
    w AS women,
    u AS unrecognised,
    jenis_dapil,
    w / n AS women_share,
    required,
    complies
FROM party_lists
