-- Monthly run requests expanded into the days to cache, or one error row.
WITH r AS (
  SELECT q.*, c.collection_id, c.origin_date,
         CASE WHEN regexp_matches(q.yearmonth, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$')
              THEN TRY_CAST(q.yearmonth AS TIMESTAMPTZ) END AS ym,
         CASE WHEN q.time IS NULL THEN q.received_at
              WHEN regexp_matches(q.time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$')
              THEN TRY_CAST(q.time AS TIMESTAMPTZ) END AS t
  FROM run_requests q LEFT JOIN collections c ON c.name = q.collection
  WHERE q.workflow = 'monthly'),
e AS (
  SELECT *, CASE WHEN collection_id IS NULL THEN 'collection'
                 WHEN yearmonth IS NOT NULL AND ym IS NULL THEN 'yearmonth'
                 WHEN yearmonth IS NULL AND t IS NULL THEN 'time' END AS error,
         CASE WHEN yearmonth IS NOT NULL THEN CAST(date_trunc('month', timezone('UTC', ym)) AS DATE)
              WHEN month_offset = 0 THEN CAST(date_trunc('month', timezone('UTC', t)) AS DATE)
              ELSE CAST(date_trunc('month', timezone('UTC', t)) - INTERVAL 1 MONTH AS DATE) END AS m
  FROM r)
SELECT request_id, collection_id, CAST(d AS DATE) AS day, coalesce(skip_existing, true) AS skip_existing, NULL AS error
FROM e, generate_series(greatest(m, origin_date), last_day(m), INTERVAL 1 DAY) AS g(d)
WHERE error IS NULL AND greatest(m, origin_date) <= last_day(m)
UNION ALL
SELECT request_id, collection_id, NULL, NULL, error FROM e WHERE error IS NOT NULL
