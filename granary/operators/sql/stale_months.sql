-- Data files older than the newest catalog change touching their month.
WITH f AS (
  SELECT c.collection_id, c.concept_id, s.path, s.modified,
         TRY_CAST(regexp_extract(s.path, '/year=([^/]*)/', 1) AS INTEGER) AS year,
         TRY_CAST(regexp_extract(s.path, '/month=([^/]*)/', 1) AS INTEGER) AS month
  FROM store_files s JOIN collections c
    ON starts_with(s.path, 'v2/' || c.collection_id || '/year=') AND ends_with(s.path, '.parquet')),
hits AS (
  SELECT f.path, f.collection_id, f.year, f.month, f.modified, g.granule_id, g.updated
  FROM f JOIN granules g ON g.collection_concept_id = f.concept_id
  WHERE g.updated > f.modified
    AND timezone('UTC', g.time_start) <= last_day(make_date(f.year, f.month, 1)) + INTERVAL 86399 SECOND
    AND timezone('UTC', g.time_end) >= make_date(f.year, f.month, 1)
    AND EXISTS (
      SELECT 1 FROM generate_series(make_date(f.year, f.month, 1), last_day(make_date(f.year, f.month, 1)), INTERVAL 1 DAY) AS t(d)
      WHERE timezone('UTC', g.time_start) <= t.d + INTERVAL 86399 SECOND AND timezone('UTC', g.time_end) >= t.d))
SELECT path, collection_id, year, month, modified, count(DISTINCT granule_id) AS n_newer, max(updated) AS newest
FROM hits GROUP BY ALL
