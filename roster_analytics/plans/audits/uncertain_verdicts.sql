-- The failing lists that their unrecognised genders could save.
-- uses: party_lists
SELECT data_id, partai, n AS candidates, w AS women, u AS unrecognised, required - w AS needed
FROM party_lists
WHERE 10 * w < 3 * n AND 10 * (w + u) >= 3 * n
