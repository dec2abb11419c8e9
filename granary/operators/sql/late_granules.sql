-- Granules first published after their acquisition month: straggler or missed.
WITH f AS (
  SELECT granule_id, min(updated) AS first_updated,
         arg_min(time_start, (epoch_us(updated), epoch_us(time_start))) AS time_start,
         arg_min(collection_concept_id, (epoch_us(updated), epoch_us(time_start))) AS concept
  FROM granules WHERE collection_concept_id IN (SELECT concept_id FROM collections) GROUP BY granule_id),
k AS (
  SELECT f.*, c.collection_id, date_trunc('month', timezone('UTC', time_start)) AS m FROM f JOIN collections c ON c.concept_id = f.concept)
SELECT granule_id, collection_id, time_start, first_updated,
       CASE WHEN timezone('UTC', first_updated) >= m + INTERVAL 2 MONTH THEN 'missed' ELSE 'straggler' END AS class
FROM k WHERE timezone('UTC', first_updated) >= m + INTERVAL 1 MONTH
