-- Data files a datetime-pruned scan opens per valid search.
WITH r AS (
  SELECT search_id, collection_id, west, south, east, north,
         CASE WHEN regexp_matches(split_part(datetime, '/', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$')
              THEN TRY_CAST(split_part(datetime, '/', 1) AS TIMESTAMPTZ) END AS s,
         CASE WHEN regexp_matches(split_part(datetime, '/', 2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$')
              THEN TRY_CAST(split_part(datetime, '/', 2) AS TIMESTAMPTZ) END AS e
  FROM searches WHERE len(string_split(datetime, '/')) = 2),
v AS (
  SELECT * FROM r
  WHERE west IS NOT NULL AND south IS NOT NULL AND east IS NOT NULL AND north IS NOT NULL
    AND NOT isnan(west) AND NOT isnan(east) AND NOT isnan(south) AND NOT isnan(north)
    AND west BETWEEN -180 AND 180 AND east BETWEEN -180 AND 180 AND south BETWEEN -90 AND 90 AND north BETWEEN -90 AND 90
    AND west < east AND south < north AND s IS NOT NULL AND e IS NOT NULL AND s <= e),
f AS (SELECT collection, source_file, count(*) AS n, min(datetime) AS lo, max(datetime) AS hi FROM archive_items GROUP BY ALL)
SELECT v.search_id, count(f.source_file) AS n_files,
       count(f.source_file) FILTER (WHERE f.lo IS NULL OR (f.hi >= v.s AND f.lo <= v.e)) AS n_opened,
       coalesce(sum(f.n) FILTER (WHERE f.lo IS NULL OR (f.hi >= v.s AND f.lo <= v.e)), 0) AS rows_opened
FROM v LEFT JOIN f ON f.collection = v.collection_id GROUP BY v.search_id
