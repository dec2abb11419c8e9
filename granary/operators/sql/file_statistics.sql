-- Row count and datetime bounds per data file.
SELECT source_file, count(*) AS n_rows, min(datetime) AS min_datetime, max(datetime) AS max_datetime
FROM archive_items GROUP BY source_file
