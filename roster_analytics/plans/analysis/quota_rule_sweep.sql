-- Compliance under every share from 5% to 50% and three ways of rounding.
-- uses: party_lists
WITH shares AS (
    SELECT jenis_dapil, n, w, unnest(range(5, 51, 5))::INTEGER AS share_pct FROM party_lists
),
exact AS (SELECT *, n * share_pct * 0.01 AS target FROM shares),
rules AS (
    SELECT
        *,
        unnest(['up', 'half_up', 'down']) AS rounding,
        unnest([ceil(target), round(target), floor(target)]) AS required
    FROM exact
)
SELECT
    jenis_dapil,
    share_pct,
    rounding,
    count(*) AS lists,
    count(*) FILTER (w >= required) AS complying_lists,
    coalesce(sum(required - w) FILTER (w < required), 0)::BIGINT AS women_missing
FROM rules
GROUP BY jenis_dapil, share_pct, rounding
