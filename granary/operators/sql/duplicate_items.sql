-- Items stored in more than one archive row.
SELECT collection, id, count(*) AS n_rows, list_sort(list(DISTINCT make_date(year, month, 1))) AS months,
       len(list(DISTINCT make_date(year, month, 1))) > 1 AS cross_month
FROM archive_items WHERE id IS NOT NULL GROUP BY collection, id HAVING count(*) > 1
