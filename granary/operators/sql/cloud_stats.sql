-- Cloud cover over distinct scenes per tile and collection month.
WITH s AS (SELECT collection, id, year, month, max(eo_cloud_cover) AS cloud FROM archive_items GROUP BY ALL)
SELECT collection, nullif(regexp_extract(id, '\.T([0-9]{2}[A-Z]{3})\.', 1), '') AS tile, year, month, count(*) AS n_scenes, count(cloud) AS n_cloud,
       avg(cloud) AS mean_cloud, min(cloud) AS min_cloud, max(cloud) AS max_cloud,
       count(*) FILTER (WHERE cloud <= 10) AS n_clear
FROM s GROUP BY ALL
