-- Months from the origin month to the last complete month without a data file.
WITH t AS (SELECT date_trunc('month', max(timezone('UTC', updated))) - INTERVAL 1 MONTH AS last_m FROM granules),
spine AS (
  SELECT collection_id, unnest(generate_series(date_trunc('month', origin_date), (SELECT CAST(last_m AS DATE) FROM t), INTERVAL 1 MONTH)) AS m
  FROM collections),
p AS (
  SELECT collection_id, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
         'v2/' || collection_id || '/year=' || year(m) || '/month=' || month(m) || '/' || collection_id || '-' || year(m) || '-' || month(m) || '.parquet' AS path
  FROM spine)
SELECT collection_id, year, month FROM p WHERE path NOT IN (SELECT path FROM store_files)
