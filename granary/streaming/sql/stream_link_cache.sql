-- Daily link cache keeping, per granule and day, the newest record published before the month-after cutoff.
WITH k AS (
  SELECT g.granule_id, g.updated, g.time_start, g.time_end, c.collection_id,
         CASE WHEN json_valid(g.links) AND json_type(g.links) = 'ARRAY' THEN
           list_filter(CAST(json_extract(g.links, '$[*]') AS JSON[]),
             lambda e: json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.href') = 'VARCHAR', false)
                  AND starts_with(e ->> '$.href', 'https') AND ends_with(e ->> '$.href', 'stac.json'))[1] ->> '$.href'
         END AS link
  FROM granules g JOIN collections c ON g.collection_concept_id = c.concept_id),
cur AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY granule_id ORDER BY updated DESC) = 1),
last AS (SELECT collection_id, last_day(max(timezone('UTC', time_start))) AS last_day FROM cur GROUP BY 1),
spine AS (
  SELECT c.collection_id, CAST(unnest(generate_series(c.origin_date, l.last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM collections c JOIN last l USING (collection_id) WHERE c.origin_date <= l.last_day),
days AS (
  SELECT DISTINCT k.granule_id, CAST(d.d AS DATE) AS day
  FROM k, generate_series(CAST(timezone('UTC', k.time_start) AS DATE) - 1, CAST(timezone('UTC', k.time_end) AS DATE), INTERVAL 1 DAY) AS d(d)
  WHERE timezone('UTC', k.time_start) <= d.d + INTERVAL 86399 SECOND AND timezone('UTC', k.time_end) >= d.d),
acc AS (
  SELECT k.*, days.day FROM k JOIN days USING (granule_id)
  WHERE timezone('UTC', k.updated) < date_trunc('month', days.day) + INTERVAL 2 MONTH),
best AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY granule_id, day ORDER BY updated DESC, link ASC NULLS LAST) = 1),
hits AS (
  SELECT b.* FROM best b JOIN spine s USING (collection_id, day)
  WHERE b.link IS NOT NULL AND timezone('UTC', b.time_start) <= b.day + INTERVAL 86399 SECOND AND timezone('UTC', b.time_end) >= b.day),
n AS (SELECT collection_id, day, count(DISTINCT granule_id) AS n FROM hits GROUP BY ALL)
SELECT DISTINCT h.collection_id, h.day, h.link AS url, CAST(n.n AS INTEGER) AS n_links FROM hits h JOIN n USING (collection_id, day)
UNION ALL
SELECT s.collection_id, s.day, NULL, 0 FROM spine s
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.collection_id = s.collection_id AND n.day = s.day)
