-- The daily link cache rebuilt from the catalog's current records.
WITH g AS (
  SELECT g.granule_id, g.updated, g.time_start, g.time_end, c.collection_id, c.origin_date, CASE WHEN json_valid(g.links) AND json_type(g.links) = 'ARRAY' THEN list_filter(CAST(json_extract(g.links, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.href') = 'VARCHAR', false) AND starts_with(e ->> '$.href', 'https') AND ends_with(e ->> '$.href', 'stac.json'))[1] ->> '$.href' END AS link
  FROM granules g JOIN collections c ON g.collection_concept_id = c.concept_id),
cur AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY granule_id ORDER BY updated DESC, link ASC NULLS LAST) = 1),
last AS (SELECT collection_id, last_day(max(timezone('UTC', time_start))) AS last_day FROM cur GROUP BY 1),
spine AS (
  SELECT c.collection_id, CAST(unnest(generate_series(c.origin_date, l.last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM collections c JOIN last l USING (collection_id) WHERE c.origin_date <= l.last_day),
hits AS (
  SELECT s.collection_id, s.day, cur.granule_id, cur.link FROM spine s JOIN cur
    ON cur.collection_id = s.collection_id
   AND timezone('UTC', cur.time_start) <= s.day + INTERVAL 86399 SECOND
   AND timezone('UTC', cur.time_end) >= s.day
  WHERE cur.link IS NOT NULL),
n AS (SELECT collection_id, day, count(DISTINCT granule_id) AS n FROM hits GROUP BY ALL),
cache AS (
  SELECT DISTINCT h.collection_id, h.day, h.link AS url, CAST(n.n AS INTEGER) AS n_links FROM hits h JOIN n USING (collection_id, day)
  UNION ALL
  SELECT s.collection_id, s.day, NULL, 0 FROM spine s
  WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.collection_id = s.collection_id AND n.day = s.day))
SELECT * FROM cache
