-- Typed rows of successfully fetched documents per (url, collection_id).
WITH d AS (SELECT url, fetched_at, status, body, TRY(decode(body)) AS txt FROM item_docs),
latest AS (SELECT * FROM d QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY url)),
per_url AS (
  SELECT url, count(DISTINCT (status, body)) AS kinds, any_value(status) AS status, any_value(txt) AS txt
  FROM latest GROUP BY url),
good AS (
  SELECT url, CAST(txt AS JSON) AS j FROM per_url
  WHERE kinds = 1 AND status = 200 AND txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'),
pairs AS (SELECT DISTINCT url, collection_id FROM link_entries)
SELECT p.url, p.collection_id AS collection,
       CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN j ->> '$.id' END AS id,
       CASE WHEN json_type(j, '$.stac_version') = 'VARCHAR' THEN j ->> '$.stac_version' END AS stac_version,
       TRY_CAST(j -> 'properties' ->> 'datetime' AS TIMESTAMPTZ) AS datetime,
       TRY_CAST(j -> 'properties' ->> 'start_datetime' AS TIMESTAMPTZ) AS start_datetime,
       TRY_CAST(j -> 'properties' ->> 'end_datetime' AS TIMESTAMPTZ) AS end_datetime,
       TRY_CAST(j -> 'properties' ->> 'updated' AS TIMESTAMPTZ) AS updated,
       TRY_CAST(j -> 'properties' ->> 'eo:cloud_cover' AS DOUBLE) AS eo_cloud_cover,
       j -> 'properties' ->> 'platform' AS platform,
       CASE WHEN json_type(j, '$.bbox') = 'ARRAY' AND json_array_length(j, '$.bbox') = 4 THEN
         {'xmin': CAST(j -> 'bbox' ->> 0 AS DOUBLE), 'ymin': CAST(j -> 'bbox' ->> 1 AS DOUBLE),
          'xmax': CAST(j -> 'bbox' ->> 2 AS DOUBLE), 'ymax': CAST(j -> 'bbox' ->> 3 AS DOUBLE)} END AS bbox,
       CAST(coalesce(len(json_keys(j, '$.assets')), 0) AS INTEGER) AS n_assets,
       j -> 'properties' -> 'processing:software' ->> 'Atmospheric Correction' AS software
FROM pairs p JOIN good g USING (url)
