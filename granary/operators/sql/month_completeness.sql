-- Expected against present day files per collection month with any file.
WITH files AS (
  SELECT path, regexp_extract(path, '^links/([^/]+)/', 1) AS collection_id,
         TRY_CAST(regexp_extract(path, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) AS DATE) AS day
  FROM store_files
  WHERE regexp_matches(path, '^links/[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{4}-[0-9]{2}-[0-9]{2}\.json$')),
ok AS (
  SELECT * FROM files
  WHERE day IS NOT NULL AND path = 'links/' || collection_id || '/' || strftime(day, '%Y/%m/%Y-%m-%d') || '.json'),
present AS (
  SELECT collection_id, year(day) AS y, month(day) AS m, list_sort(list(DISTINCT day)) AS days
  FROM ok WHERE collection_id IN (SELECT collection_id FROM collections) GROUP BY ALL),
e AS (
  SELECT p.*, list_transform(generate_series(
           CASE WHEN make_date(y, m, 1) = date_trunc('month', c.origin_date) THEN c.origin_date ELSE make_date(y, m, 1) END,
           last_day(make_date(y, m, 1)), INTERVAL 1 DAY), lambda x: CAST(x AS DATE)) AS expected
  FROM present p JOIN collections c USING (collection_id))
SELECT collection_id, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       CAST(len(expected) AS INTEGER) AS n_expected, CAST(len(days) AS INTEGER) AS n_present,
       list_sort(list_filter(expected, lambda d: NOT list_contains(days, d))) AS missing_days,
       list_sort(list_filter(days, lambda d: NOT list_contains(expected, d))) AS unexpected_days,
       len(list_filter(expected, lambda d: NOT list_contains(days, d))) = 0
         AND len(list_filter(days, lambda d: NOT list_contains(expected, d))) = 0 AS complete
FROM e
