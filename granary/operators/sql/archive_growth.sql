-- Rows per collection month with the running total.
SELECT collection, year, month, count(*) AS n_rows,
       sum(count(*)) OVER (PARTITION BY collection ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_rows
FROM archive_items GROUP BY collection, year, month
