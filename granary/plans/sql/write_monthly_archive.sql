-- Rows written for LND30_2.0 2024-01: one per listed cached entry of the month whose document fetched.
WITH listed AS (SELECT path FROM store_files WHERE regexp_matches(path, '^links/LND30_2\.0/2024/01/2024-01-[0-9]{2}\.json$')),
entries AS (SELECT e.* FROM link_entries e JOIN listed USING (path)),
docs AS (SELECT url, fetched_at, status, body, TRY(decode(body)) AS txt FROM item_docs),
latest AS (SELECT * FROM docs QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY url)),
per_url AS (SELECT url, count(DISTINCT (status, body)) AS kinds, any_value(status) AS status, any_value(txt) AS txt FROM latest GROUP BY url),
good AS (
  SELECT url, CAST(txt AS JSON) AS j FROM per_url
  WHERE kinds = 1 AND status = 200 AND txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
SELECT e.collection_id AS collection, CAST(year(e.day) AS INTEGER) AS year, CAST(month(e.day) AS INTEGER) AS month,
       CASE WHEN json_type(g.j, '$.id') = 'VARCHAR' THEN g.j ->> '$.id' END AS id,
       TRY_CAST(g.j -> 'properties' ->> 'datetime' AS TIMESTAMPTZ) AS datetime
FROM entries e JOIN good g USING (url)
