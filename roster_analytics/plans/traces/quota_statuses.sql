-- Each occurring number of candidates and of women with its status.
-- uses: report_groups
SELECT
    n AS candidates,
    w AS women,
    count(*) AS row_count,
    w // nullif((3 * n + 9) // 10, 0) AS status
FROM report_groups
GROUP BY n, w
