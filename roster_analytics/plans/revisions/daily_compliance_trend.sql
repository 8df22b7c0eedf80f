-- Each party's totals over the fetch that represents each district at the end of each day.
-- uses: fetches, stream_candidate_ingest
WITH standing AS (
    SELECT as_of_date, fetch_id
    FROM (SELECT DISTINCT fetch_date AS as_of_date FROM fetches)
    JOIN fetches ON fetch_date <= as_of_date
    WHERE fetch_id IN (SELECT fetch_id FROM stream_candidate_ingest)
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, data_id ORDER BY fetched_at DESC, fetch_id DESC
    ) = 1
),
fetched_lists AS (
    SELECT fetch_id, partai, count(*) AS n, count(*) FILTER (jenis_kelamin = 'PEREMPUAN') AS w
    FROM stream_candidate_ingest
    GROUP BY fetch_id, partai
)
SELECT
    as_of_date,
    partai,
    count(*) AS lists,
    count(*) FILTER (10 * w >= 3 * n) AS complying_lists,
    sum(n)::BIGINT AS candidates,
    sum(w)::BIGINT AS women
FROM standing
JOIN fetched_lists USING (fetch_id)
GROUP BY as_of_date, partai
