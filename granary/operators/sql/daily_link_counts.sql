-- Per collection day from the origin to the last listed day: cached, empty or missing.
WITH files AS (
  SELECT path, regexp_extract(path, '^links/([^/]+)/', 1) AS collection_id,
         TRY_CAST(regexp_extract(path, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) AS DATE) AS day
  FROM store_files
  WHERE regexp_matches(path, '^links/[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{4}-[0-9]{2}-[0-9]{2}\.json$')),
ok AS (
  SELECT * FROM files
  WHERE day IS NOT NULL AND path = 'links/' || collection_id || '/' || strftime(day, '%Y/%m/%Y-%m-%d') || '.json'),
last AS (SELECT collection_id, max(day) AS last_day FROM ok GROUP BY 1),
spine AS (
  SELECT c.collection_id, CAST(unnest(generate_series(c.origin_date, l.last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM collections c JOIN last l USING (collection_id) WHERE c.origin_date <= l.last_day),
cnt AS (SELECT path, count(*) AS n, count(DISTINCT url) AS d FROM link_entries GROUP BY path)
SELECT s.collection_id, s.day,
       CASE WHEN o.path IS NULL THEN 'missing' WHEN cnt.n IS NULL THEN 'empty' ELSE 'cached' END AS state,
       CASE WHEN o.path IS NOT NULL THEN coalesce(cnt.n, 0) END AS n_links,
       CASE WHEN o.path IS NOT NULL THEN coalesce(cnt.d, 0) END AS n_distinct
FROM spine s LEFT JOIN ok o USING (collection_id, day) LEFT JOIN cnt ON cnt.path = o.path
