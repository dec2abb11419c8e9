-- First failing check per catalog row; null when the row is usable.
WITH g AS (
  SELECT g.*, c.collection_id,
         CASE WHEN json_valid(g.links) AND json_type(g.links) = 'ARRAY' THEN
           list_filter(CAST(json_extract(g.links, '$[*]') AS JSON[]),
             lambda e: json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.href') = 'VARCHAR', false)
                  AND starts_with(e ->> '$.href', 'https') AND ends_with(e ->> '$.href', 'stac.json'))[1] ->> '$.href'
         END AS link,
         list_transform(string_split_regex(trim(g.polygons[1][1], E' \t\n\r'), '\s+'), lambda t: TRY_CAST(t AS DOUBLE)) AS nums
  FROM granules g LEFT JOIN collections c ON g.collection_concept_id = c.concept_id)
SELECT granule_id, updated,
  CASE WHEN collection_id IS NULL THEN 'unknown_collection'
       WHEN time_start IS NULL OR time_end IS NULL OR time_end < time_start THEN 'bad_time'
       WHEN link IS NULL THEN 'no_link'
       WHEN regexp_extract(link, '\.T([0-9]{2}[A-Z]{3})\.', 1) = '' THEN 'bad_tile'
       WHEN cloud_cover IS NOT NULL AND NOT regexp_matches(trim(cloud_cover, E' \t\n\r'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'bad_cloud_cover'
       WHEN polygons[1][1] IS NULL OR nums IS NULL OR len(nums) % 2 <> 0 OR len(nums) < 8
            OR len(list_filter(nums, lambda v: v IS NULL)) > 0 THEN 'no_footprint'
  END AS reason
FROM g
