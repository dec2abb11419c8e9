-- Acquisition days and gaps per tile and collection.
WITH d AS (
  SELECT DISTINCT collection, nullif(regexp_extract(id, '\.T([0-9]{2}[A-Z]{3})\.', 1), '') AS tile, CAST(timezone('UTC', datetime) AS DATE) AS day
  FROM archive_items WHERE datetime IS NOT NULL AND nullif(regexp_extract(id, '\.T([0-9]{2}[A-Z]{3})\.', 1), '') IS NOT NULL),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY collection, tile ORDER BY day) AS gap FROM d)
SELECT collection, tile, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day,
       CAST(max(gap) AS INTEGER) AS max_gap_days, avg(gap) AS mean_gap_days
FROM g GROUP BY ALL
