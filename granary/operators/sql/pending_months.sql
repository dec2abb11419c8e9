-- Collection months in 2023-09..2024-03 from the origin month without their data file.
WITH spine AS (
  SELECT collection_id,
         unnest(generate_series(greatest(date_trunc('month', origin_date), DATE '2023-09-01'), DATE '2024-03-01', INTERVAL 1 MONTH)) AS m
  FROM collections),
p AS (
  SELECT collection_id, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
         'v2/' || collection_id || '/year=' || year(m) || '/month=' || month(m) || '/' || collection_id || '-' || year(m) || '-' || month(m) || '.parquet' AS path
  FROM spine)
SELECT collection_id, year, month, path FROM p WHERE path NOT IN (SELECT path FROM store_files)
