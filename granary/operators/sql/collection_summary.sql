-- Rows, items, time range, tiles and months per collection.
SELECT collection, count(*) AS n_rows, count(DISTINCT id) AS n_items, min(datetime) AS first_datetime,
       max(datetime) AS last_datetime, count(DISTINCT nullif(regexp_extract(id, '\.T([0-9]{2}[A-Z]{3})\.', 1), '')) AS n_tiles, count(DISTINCT (year, month)) AS n_months
FROM archive_items GROUP BY collection
