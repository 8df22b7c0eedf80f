-- Each occurring length of list with the fewest women that meet the quota.
-- uses: report_groups
SELECT n AS candidates, count(*) AS row_count, (3 * n + 9) // 10 AS required
FROM report_groups
GROUP BY n
