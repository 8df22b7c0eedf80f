-- Each collected spelling of a party with its published form.
SELECT partai, count(*) AS row_count, upper(partai) AS cleaned FROM candidate_records GROUP BY ALL
