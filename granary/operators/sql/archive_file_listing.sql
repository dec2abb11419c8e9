-- Data files per collection, ranked by path.
SELECT c.collection_id, s.path,
       CAST(row_number() OVER (PARTITION BY c.collection_id ORDER BY s.path COLLATE "C") AS INTEGER) AS rank,
       TRY_CAST(regexp_extract(s.path, '/year=([^/]*)/', 1) AS INTEGER) AS year,
       TRY_CAST(regexp_extract(s.path, '/month=([^/]*)/', 1) AS INTEGER) AS month,
       s.length
FROM store_files s JOIN collections c
  ON starts_with(s.path, 'v2/' || c.collection_id || '/year=') AND ends_with(s.path, '.parquet')
