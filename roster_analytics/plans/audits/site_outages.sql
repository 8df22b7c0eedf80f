-- Runs of quarter hours in which most tried districts failed, and in one of them three or more.
-- uses: fetches
WITH tries AS (
    SELECT
        epoch_us(fetched_at) // 900000000 AS period,
        data_id,
        count(*) FILTER (http_status = 200) = 0 AS failed,
        count(*) AS attempts,
        min(fetched_at) AS first_at,
        max(fetched_at) AS last_at
    FROM fetches
    GROUP BY period, data_id
),
periods AS (
    SELECT
        period,
        count(*) FILTER (failed) AS failing,
        2 * failing > count(*) AS is_down,
        sum(attempts) FILTER (failed) AS failures,
        min(first_at) FILTER (failed) AS started_at,
        max(last_at) FILTER (failed) AS ended_at
    FROM tries
    GROUP BY period
),
numbered AS (
    SELECT *, count(*) FILTER (NOT is_down) OVER (ORDER BY period) AS outage FROM periods
)
SELECT
    min(started_at) AS started_at,
    max(ended_at) AS ended_at,
    sum(failures)::BIGINT AS failures,
    max(failing) AS peak_districts
FROM numbered
WHERE is_down
GROUP BY outage
HAVING peak_districts >= 3
