-- Every (granule, day) whose 00:00:00..23:59:59 UTC window the current row touches.
WITH cur AS (
  SELECT granule_id, arg_min(collection_concept_id, (-epoch_us(updated), epoch_us(time_start))) AS concept,
         arg_min(time_start, (-epoch_us(updated), epoch_us(time_start))) AS ts,
         arg_min(time_end, (-epoch_us(updated), epoch_us(time_start))) AS te
  FROM granules WHERE collection_concept_id IN (SELECT concept_id FROM collections)
  GROUP BY granule_id),
days AS (
  SELECT granule_id, concept, ts, te,
         unnest(generate_series(CAST(timezone('UTC', ts) AS DATE) - 1, CAST(timezone('UTC', te) AS DATE), INTERVAL 1 DAY)) AS d
  FROM cur WHERE te IS NOT NULL AND ts IS NOT NULL)
SELECT granule_id, CAST(d AS DATE) AS day, c.collection_id
FROM days JOIN collections c ON c.concept_id = days.concept
WHERE timezone('UTC', ts) <= CAST(d AS DATE) + INTERVAL 86399 SECOND AND timezone('UTC', te) >= CAST(d AS DATE)
