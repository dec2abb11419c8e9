-- Current catalog scenes with an https link absent from archive months that are held.
WITH g AS (
  SELECT g.granule_id, g.title, g.updated, g.time_start, g.time_end, c.collection_id,
         CASE WHEN json_valid(g.links) AND json_type(g.links) = 'ARRAY' THEN
           list_filter(CAST(json_extract(g.links, '$[*]') AS JSON[]),
             lambda e: json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.href') = 'VARCHAR', false)
                  AND starts_with(e ->> '$.href', 'https') AND ends_with(e ->> '$.href', 'stac.json'))[1] ->> '$.href'
         END AS link
  FROM granules g LEFT JOIN collections c ON g.collection_concept_id = c.concept_id),
cur AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY granule_id ORDER BY updated DESC, title) = 1),
scenes AS (
  SELECT DISTINCT cur.collection_id, CAST(year(t.d) AS INTEGER) AS year, CAST(month(t.d) AS INTEGER) AS month, cur.granule_id, cur.title
  FROM cur, generate_series(CAST(timezone('UTC', cur.time_start) AS DATE) - 1, CAST(timezone('UTC', cur.time_end) AS DATE), INTERVAL 1 DAY) AS t(d)
  WHERE cur.collection_id IS NOT NULL AND cur.link IS NOT NULL
    AND timezone('UTC', cur.time_start) <= t.d + INTERVAL 86399 SECOND AND timezone('UTC', cur.time_end) >= t.d)
SELECT s.* FROM scenes s
WHERE EXISTS (SELECT 1 FROM archive_items a WHERE a.collection = s.collection_id AND a.year = s.year AND a.month = s.month)
  AND NOT EXISTS (SELECT 1 FROM archive_items a WHERE a.collection = s.collection_id AND a.year = s.year AND a.month = s.month AND a.id = s.title)
