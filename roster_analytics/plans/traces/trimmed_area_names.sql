-- Each name of the seat sources before and after trimming.
SELECT area_name, count(*) AS row_count, trim(area_name) AS trimmed
FROM (
    SELECT dapil AS area_name FROM national_seats
    UNION ALL SELECT dapil FROM provincial_seats
    UNION ALL SELECT nama_kabko FROM regency_seats
)
GROUP BY ALL
