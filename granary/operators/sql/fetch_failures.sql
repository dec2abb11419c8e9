-- Cached entries, repeats kept, whose document failed, with the reason.
WITH d AS (
  SELECT url, fetched_at, status, body, TRY(decode(body)) AS txt FROM item_docs),
v AS (
  SELECT *, CASE WHEN body IS NULL OR txt IS NULL THEN 'not_utf8'
                 WHEN NOT json_valid(txt) THEN 'bad_json'
                 WHEN json_type(txt) <> 'OBJECT' THEN 'not_object' END AS verdict,
            CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' AND json_type(txt, '$.id') = 'VARCHAR' THEN txt ->> '$.id' END AS doc_id
  FROM d),
latest AS (SELECT * FROM v QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY url)),
per_url AS (
  SELECT url, count(DISTINCT (status, body)) AS kinds, any_value(status) AS status,
         any_value(verdict) AS verdict, any_value(doc_id) AS doc_id
  FROM latest GROUP BY url),
attempts AS (SELECT url, count(*) AS attempts FROM item_docs GROUP BY url),
outcome AS (
  SELECT u.url,
         CASE WHEN p.url IS NULL THEN 'missing' WHEN p.kinds > 1 THEN 'conflict'
              WHEN p.status <> 200 THEN 'http_' || p.status ELSE p.verdict END AS error,
         p.doc_id, coalesce(a.attempts, 0) AS attempts
  FROM (SELECT DISTINCT url FROM link_entries) u LEFT JOIN per_url p USING (url) LEFT JOIN attempts a USING (url))
SELECT e.collection_id, e.day, e.pos, e.url, o.error FROM link_entries e JOIN outcome o USING (url) WHERE o.error IS NOT NULL
