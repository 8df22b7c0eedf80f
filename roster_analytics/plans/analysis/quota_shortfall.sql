-- The smallest remedies of each failing list, found by trying every number in turn.
-- uses: party_lists
SELECT
    data_id,
    partai,
    n AS candidates,
    w AS women,
    required,
    required - w AS to_replace,
    list_min([a FOR a IN range(n + 1) IF 10 * (w + a) >= 3 * (n + a)]) AS to_add,
    list_min([d FOR d IN range(n) IF 10 * w >= 3 * (n - d)]) AS to_withdraw
FROM party_lists
WHERE NOT complies
