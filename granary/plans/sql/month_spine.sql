-- Backfill requests expanded into first-of-month dates, or one error row.
WITH r AS (
  SELECT q.*, c.collection_id, c.origin_date,
         CASE WHEN regexp_matches(q.start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$')
              THEN TRY_CAST(q.start_date AS TIMESTAMPTZ) END AS s,
         CASE WHEN regexp_matches(q.end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$')
              THEN TRY_CAST(q.end_date AS TIMESTAMPTZ) END AS e
  FROM run_requests q LEFT JOIN collections c ON c.name = q.collection
  WHERE q.workflow = 'backfill'),
b AS (
  SELECT *,
         CAST(date_trunc('month', coalesce(CAST(timezone('UTC', s) AS DATE), origin_date)) AS DATE) AS sm,
         CAST(date_trunc('month', coalesce(CAST(timezone('UTC', e) AS DATE),
              CAST(date_trunc('month', timezone('UTC', received_at)) - INTERVAL 1 MONTH AS DATE))) AS DATE) AS em
  FROM r),
k AS (
  SELECT *, CASE WHEN collection_id IS NULL THEN 'collection'
                 WHEN start_date IS NOT NULL AND s IS NULL THEN 'start_date'
                 WHEN end_date IS NOT NULL AND e IS NULL THEN 'end_date'
                 WHEN sm > em THEN 'order' END AS error
  FROM b)
SELECT request_id, collection_id, CAST(m AS DATE) AS month, NULL AS error
FROM k, generate_series(sm, em, INTERVAL 1 MONTH) AS g(m) WHERE error IS NULL
UNION ALL
SELECT request_id, collection_id, NULL, error FROM k WHERE error IS NOT NULL
