-- Runs of two or more failures of a district, each at most ten minutes after the one before.
-- uses: fetches
WITH marked AS (
    SELECT
        data_id,
        fetched_at,
        http_status,
        fetched_at > lag(fetched_at) OVER in_order + INTERVAL 10 MINUTES AS is_new
    FROM fetches
    WHERE http_status IS DISTINCT FROM 200
    WINDOW in_order AS (PARTITION BY data_id ORDER BY fetched_at)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY data_id ORDER BY fetched_at) AS burst
    FROM marked
)
SELECT
    data_id,
    min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at,
    count(*) AS failures,
    count(*) - count(http_status) AS no_reply
FROM numbered
GROUP BY data_id, burst
HAVING failures >= 2
