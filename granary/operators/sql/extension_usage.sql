-- Rows declaring each extension per collection month.
SELECT collection, year, month, ext AS extension, count(*) AS n
FROM (SELECT collection, year, month, unnest(list_distinct(list_filter(stac_extensions, lambda e: e IS NOT NULL))) AS ext FROM archive_items)
GROUP BY ALL
