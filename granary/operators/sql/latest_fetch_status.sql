-- Fetch log summary per url.
WITH m AS (SELECT url, max(fetched_at) AS last_at, min(fetched_at) AS first_at FROM item_docs GROUP BY url),
fin AS (
  SELECT i.url, CASE WHEN count(DISTINCT i.status) = 1 THEN any_value(i.status) END AS final_status
  FROM item_docs i JOIN m ON i.url = m.url AND i.fetched_at = m.last_at GROUP BY i.url),
earlier AS (
  SELECT DISTINCT i.url FROM item_docs i JOIN m USING (url)
  WHERE i.fetched_at < m.last_at AND (i.status IS NULL OR i.status <> 200))
SELECT i.url, count(*) AS attempts, count(DISTINCT (i.fetched_at, i.status, i.body)) AS distinct_attempts,
       any_value(m.first_at) AS first_fetched_at, any_value(m.last_at) AS last_fetched_at,
       any_value(fin.final_status) AS final_status,
       coalesce(any_value(fin.final_status) = 200 AND any_value(e.url) IS NOT NULL, false) AS retried_ok
FROM item_docs i JOIN m USING (url) JOIN fin USING (url) LEFT JOIN earlier e USING (url)
GROUP BY i.url
