-- Publication lag in hours per collection and acquisition month, nearest-rank percentiles.
WITH f AS (
  SELECT granule_id,
         arg_min(updated, (epoch_us(updated), epoch_us(time_end))) AS updated,
         arg_min(time_end, (epoch_us(updated), epoch_us(time_end))) AS time_end,
         arg_min(time_start, (epoch_us(updated), epoch_us(time_end))) AS time_start,
         arg_min(collection_concept_id, (epoch_us(updated), epoch_us(time_end))) AS concept
  FROM granules WHERE collection_concept_id IN (SELECT concept_id FROM collections) GROUP BY granule_id),
l AS (
  SELECT c.collection_id, year(timezone('UTC', time_start)) AS year, month(timezone('UTC', time_start)) AS month,
         (epoch_us(updated) - epoch_us(time_end)) / 3600000000.0 AS lag
  FROM f JOIN collections c ON c.concept_id = f.concept)
SELECT collection_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(*) AS n,
       list_sort(list(lag) FILTER (WHERE lag IS NOT NULL))[CAST(greatest(1, ceil(0.5 * count(lag))) AS INTEGER)] AS p50_hours,
       list_sort(list(lag) FILTER (WHERE lag IS NOT NULL))[CAST(greatest(1, ceil(0.9 * count(lag))) AS INTEGER)] AS p90_hours, max(lag) AS max_hours
FROM l GROUP BY ALL
