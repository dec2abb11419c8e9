-- Collection days in 2023-09-01..2024-03-31 from the origin whose link file is not listed.
WITH spine AS (
  SELECT collection_id,
         CAST(unnest(generate_series(greatest(origin_date, DATE '2023-09-01'), DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day
  FROM collections WHERE greatest(origin_date, DATE '2023-09-01') <= DATE '2024-03-31'),
p AS (SELECT collection_id, day, 'links/' || collection_id || '/' || strftime(day, '%Y/%m/%Y-%m-%d') || '.json' AS path FROM spine)
SELECT collection_id, day, path FROM p WHERE path NOT IN (SELECT path FROM store_files)
