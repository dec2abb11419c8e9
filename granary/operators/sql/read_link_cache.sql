-- Cached links of listed day files, plus one null row per listed empty list.
WITH files AS (
  SELECT path, regexp_extract(path, '^links/([^/]+)/', 1) AS collection_id,
         TRY_CAST(regexp_extract(path, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) AS DATE) AS day
  FROM store_files
  WHERE regexp_matches(path, '^links/[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{4}-[0-9]{2}-[0-9]{2}\.json$')),
ok AS (
  SELECT * FROM files
  WHERE day IS NOT NULL AND path = 'links/' || collection_id || '/' || strftime(day, '%Y/%m/%Y-%m-%d') || '.json')
SELECT o.collection_id, o.day, e.pos, e.url FROM ok o JOIN link_entries e USING (path)
UNION ALL
SELECT o.collection_id, o.day, NULL, NULL FROM ok o
WHERE NOT EXISTS (SELECT 1 FROM link_entries e WHERE e.path = o.path)
