-- Cells by day, position and number of text nodes.
-- uses: fetches, payload_cells
SELECT
    fetch_date,
    cell_no,
    len(nodes)::INTEGER AS node_count,
    count(*) AS cells,
    count(DISTINCT fetch_id) AS fetches
FROM payload_cells
JOIN fetches USING (fetch_id)
GROUP BY ALL
