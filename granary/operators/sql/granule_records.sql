-- Every catalog row typed: collection id, numeric cloud cover, https item link.
SELECT g.granule_id, g.title, c.collection_id, g.time_start, g.time_end, g.updated,
       CASE WHEN regexp_matches(trim(g.cloud_cover, E' \t\n\r'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN CAST(trim(g.cloud_cover, E' \t\n\r') AS DOUBLE) END AS cloud_cover,
       CASE WHEN json_valid(g.links) AND json_type(g.links) = 'ARRAY' THEN
         list_filter(CAST(json_extract(g.links, '$[*]') AS JSON[]),
           lambda e: json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.href') = 'VARCHAR', false)
                AND starts_with(e ->> '$.href', 'https') AND ends_with(e ->> '$.href', 'stac.json'))[1] ->> '$.href'
       END AS link
FROM granules g LEFT JOIN collections c ON g.collection_concept_id = c.concept_id
