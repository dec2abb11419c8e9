-- Tile-days observed by both of the first two collections.
WITH c AS (SELECT collection_id, row_number() OVER (ORDER BY collection_id) AS r FROM collections),
r AS (
  SELECT nullif(regexp_extract(id, '\.T([0-9]{2}[A-Z]{3})\.', 1), '') AS tile, CAST(timezone('UTC', a.datetime) AS DATE) AS day, c.r, a.id
  FROM archive_items a JOIN c ON c.collection_id = a.collection
  WHERE a.datetime IS NOT NULL AND nullif(regexp_extract(id, '\.T([0-9]{2}[A-Z]{3})\.', 1), '') IS NOT NULL AND c.r <= 2)
SELECT tile, day, count(DISTINCT id) FILTER (WHERE r = 1) AS n_a, count(DISTINCT id) FILTER (WHERE r = 2) AS n_b
FROM r GROUP BY ALL HAVING n_a > 0 AND n_b > 0
