-- Each occurring length of list with the quota as a head count.
-- uses: report_groups
SELECT n AS candidates, count(*) AS row_count, 3 * n / 10 AS target FROM report_groups GROUP BY n
