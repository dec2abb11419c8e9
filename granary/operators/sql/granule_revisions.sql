-- Granules delivered more than once: distinct rows and cloud cover changes.
WITH d AS (SELECT granule_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM granules) GROUP BY granule_id)
SELECT g.granule_id, count(*) AS n_rows, any_value(d.n_distinct) AS n_distinct,
       min(updated) AS first_updated, max(updated) AS last_updated,
       count(DISTINCT trim(cloud_cover, E' \t\n\r')) > 1 AS cloud_changed
FROM granules g JOIN d USING (granule_id)
GROUP BY g.granule_id HAVING count(*) > 1
