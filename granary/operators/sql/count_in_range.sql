-- Rows per collection with datetime in the closed January 2024 range.
SELECT collection, count(*) FILTER (WHERE datetime BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 23:59:59+00') AS n
FROM archive_items GROUP BY collection
