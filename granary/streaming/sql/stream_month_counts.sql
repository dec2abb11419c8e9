-- Accepted and late granules per collection and acquisition month of the newest record.
WITH k AS (SELECT g.*, c.collection_id FROM granules g JOIN collections c ON g.collection_concept_id = c.concept_id),
per AS (
  SELECT granule_id, arg_max(collection_id, updated) AS cid, arg_max(time_start, updated) AS ts, min(updated) AS first_updated
  FROM k GROUP BY granule_id),
m AS (SELECT *, date_trunc('month', timezone('UTC', ts)) AS mm FROM per)
SELECT cid AS collection_id, CAST(year(mm) AS INTEGER) AS year, CAST(month(mm) AS INTEGER) AS month,
       count(*) FILTER (WHERE timezone('UTC', first_updated) < mm + INTERVAL 2 MONTH) AS n_granules,
       count(*) FILTER (WHERE NOT (timezone('UTC', first_updated) < mm + INTERVAL 2 MONTH)) AS n_late
FROM m GROUP BY ALL
