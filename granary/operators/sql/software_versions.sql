-- Rows per processing-software version and collection month.
SELECT collection, year, month, processing_software.atmospheric_correction AS atmospheric_correction,
       processing_software.cloud_masking AS cloud_masking, count(*) AS n
FROM archive_items GROUP BY ALL
