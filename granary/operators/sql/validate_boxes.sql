-- First failing box rule per search request.
SELECT search_id,
  CASE WHEN west IS NULL OR south IS NULL OR east IS NULL OR north IS NULL THEN 'incomplete'
       WHEN isnan(west) OR west < -180 OR west > 180 THEN 'min_lon'
       WHEN isnan(east) OR east < -180 OR east > 180 THEN 'max_lon'
       WHEN isnan(south) OR south < -90 OR south > 90 THEN 'min_lat'
       WHEN isnan(north) OR north < -90 OR north > 90 THEN 'max_lat'
       WHEN west >= east THEN 'lon_order'
       WHEN south >= north THEN 'lat_order' END AS error
FROM searches
