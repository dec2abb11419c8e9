-- Rows and distinct items per tile and collection month.
SELECT collection, nullif(regexp_extract(id, '\.T([0-9]{2}[A-Z]{3})\.', 1), '') AS tile, year, month, count(*) AS n_rows, count(DISTINCT id) AS n_items
FROM archive_items GROUP BY ALL
