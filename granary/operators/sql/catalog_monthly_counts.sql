-- Current granules per month and collection with a monthly total.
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
  GROUP BY ALL)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, collection_id, n FROM n
UNION ALL
SELECT CAST(year(m) AS INTEGER), CAST(month(m) AS INTEGER), 'total', sum(n) FROM n GROUP BY m
