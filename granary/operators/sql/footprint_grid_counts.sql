-- Distinct scenes per one-degree cell touched by the interior of their boxes.
WITH b AS (
  SELECT collection, id, bbox.xmin AS x0, bbox.ymin AS y0, bbox.xmax AS x1, bbox.ymax AS y1 FROM archive_items
  WHERE bbox IS NOT NULL AND bbox.xmin IS NOT NULL AND bbox.ymin IS NOT NULL AND bbox.xmax IS NOT NULL AND bbox.ymax IS NOT NULL),
spans AS (
  SELECT collection, id, y0, y1, x0 AS lo, x1 AS hi FROM b WHERE x0 <= x1
  UNION ALL SELECT collection, id, y0, y1, x0, 180 FROM b WHERE x0 > x1
  UNION ALL SELECT collection, id, y0, y1, -180, x1 FROM b WHERE x0 > x1),
cells AS (
  SELECT DISTINCT s.collection, s.id, i.i AS cell_lon, j.j AS cell_lat
  FROM spans s, range(-180, 180) AS i(i), range(-90, 90) AS j(j)
  WHERE s.lo < i.i + 1 AND s.hi > i.i AND s.y0 < j.j + 1 AND s.y1 > j.j)
SELECT collection, CAST(cell_lon AS INTEGER) AS cell_lon, CAST(cell_lat AS INTEGER) AS cell_lat, count(*) AS n_scenes
FROM cells GROUP BY ALL
