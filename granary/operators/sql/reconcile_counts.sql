-- Catalog against archive counts per month; the difference only where both sides have the month.
WITH cur AS (
  SELECT * FROM (
    SELECT g.granule_id, c.collection_id, g.time_start, g.time_end FROM granules g LEFT JOIN collections c ON g.collection_concept_id = c.concept_id
    QUALIFY row_number() OVER (PARTITION BY g.granule_id ORDER BY g.updated DESC, g.time_start) = 1)
  WHERE collection_id IS NOT NULL),
months AS (
  SELECT unnest(generate_series((SELECT date_trunc('month', min(origin_date)) FROM collections),
                                (SELECT date_trunc('month', max(timezone('UTC', updated))) FROM granules), INTERVAL 1 MONTH)) AS m),
grid AS (SELECT CAST(m AS DATE) AS m, collection_id FROM months, collections),
n AS (
  SELECT grid.m, grid.collection_id, count(cur.granule_id) AS n FROM grid LEFT JOIN cur
    ON cur.collection_id = grid.collection_id
   AND timezone('UTC', cur.time_start) <= last_day(grid.m) + INTERVAL 86399 SECOND
   AND timezone('UTC', cur.time_end) >= grid.m
  GROUP BY ALL),
cat AS (
  SELECT year(m) AS year, month(m) AS month, collection_id, n FROM n
  UNION ALL SELECT year(m), month(m), 'total', sum(n) FROM n GROUP BY m),
arc AS (
  SELECT year, month, collection AS collection_id, count(*) AS n FROM archive_items GROUP BY ALL
  UNION ALL SELECT year, month, 'total', count(*) FROM archive_items GROUP BY ALL),
all_months AS (SELECT DISTINCT year, month FROM cat UNION SELECT DISTINCT year, month FROM archive_items),
ids AS (SELECT collection_id FROM collections UNION ALL SELECT 'total')
SELECT CAST(m.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month, ids.collection_id,
       coalesce(c.n, 0) AS cmr, coalesce(a.n, 0) AS archive,
       CASE WHEN EXISTS (SELECT 1 FROM cat x WHERE x.year = m.year AND x.month = m.month)
             AND EXISTS (SELECT 1 FROM archive_items y WHERE y.year = m.year AND y.month = m.month)
            THEN coalesce(c.n, 0) - coalesce(a.n, 0) ELSE 0 END AS difference
FROM all_months m CROSS JOIN ids
LEFT JOIN cat c ON c.year = m.year AND c.month = m.month AND c.collection_id = ids.collection_id
LEFT JOIN arc a ON a.year = m.year AND a.month = m.month AND a.collection_id = ids.collection_id
