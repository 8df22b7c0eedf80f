-- The collected lists whose sorted numbers are not 1 to their length.
-- uses: clean_records
SELECT
    data_id,
    fetched_at,
    partai,
    count(*) AS records,
    count(*) - count(no_urut) AS unnumbered,
    count(*) FILTER (no_urut < 1) AS below_one,
    count(*) FILTER (no_urut >= 1) - count(DISTINCT no_urut) FILTER (no_urut >= 1) AS repeated,
    greatest(max(no_urut), 0) - count(DISTINCT no_urut) FILTER (no_urut >= 1) AS skipped
FROM clean_records
GROUP BY data_id, fetched_at, partai
HAVING list(no_urut ORDER BY no_urut) IS DISTINCT FROM generate_series(1, count(*))
