-- (granule_id, updated, url) of every catalog row with an https item link.
SELECT granule_id, updated, url FROM (
  SELECT granule_id, updated,
         CASE WHEN json_valid(links) AND json_type(links) = 'ARRAY' THEN
           list_filter(CAST(json_extract(links, '$[*]') AS JSON[]),
             lambda e: json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.href') = 'VARCHAR', false)
                  AND starts_with(e ->> '$.href', 'https') AND ends_with(e ->> '$.href', 'stac.json'))[1] ->> '$.href'
         END AS url
  FROM granules) WHERE url IS NOT NULL
