-- Manifest files a query on 2024-01-10..2024-01-20 must read.
WITH f AS (
  SELECT s.path, c.collection_id FROM store_files s JOIN collections c
    ON starts_with(s.path, 'v2/' || c.collection_id || '/year=') AND ends_with(s.path, '.parquet')),
st AS (SELECT source_file, count(*) AS n, min(datetime) AS lo, max(datetime) AS hi FROM archive_items GROUP BY 1)
SELECT f.path, f.collection_id, coalesce(st.n, 0) AS n_rows FROM f LEFT JOIN st ON st.source_file = f.path
WHERE st.lo IS NULL OR st.hi IS NULL
   OR (st.hi >= TIMESTAMPTZ '2024-01-10 00:00:00+00' AND st.lo <= TIMESTAMPTZ '2024-01-20 23:59:59+00')
