-- Box of each row's first footprint ring (lat lon pairs), null when unreadable.
WITH r AS (
  SELECT granule_id, updated,
         list_transform(string_split_regex(trim(polygons[1][1], E' \t\n\r'), '\s+'), lambda t: TRY_CAST(t AS DOUBLE)) AS nums
  FROM granules),
ok AS (
  SELECT granule_id, updated,
         CASE WHEN nums IS NOT NULL AND len(nums) % 2 = 0 AND len(nums) > 0
                   AND len(list_filter(nums, lambda v: v IS NULL)) = 0 THEN nums END AS nums
  FROM r)
SELECT granule_id, updated,
       list_min(list_filter(nums, lambda v, i: i % 2 = 0)) AS xmin,
       list_min(list_filter(nums, lambda v, i: i % 2 = 1)) AS ymin,
       list_max(list_filter(nums, lambda v, i: i % 2 = 0)) AS xmax,
       list_max(list_filter(nums, lambda v, i: i % 2 = 1)) AS ymax
FROM ok
