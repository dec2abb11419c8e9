-- Current version of each granule with its delivery and version counts.
SELECT granule_id,
       arg_min(title, (-epoch_us(updated), cloud_cover IS NULL, cloud_cover, links IS NULL, links)) AS title,
       max(updated) AS updated,
       arg_min(cloud_cover, (-epoch_us(updated), cloud_cover IS NULL, cloud_cover, links IS NULL, links)) AS cloud_cover,
       count(*) AS n_rows, count(DISTINCT updated) AS n_versions
FROM granules GROUP BY granule_id
