-- One row per (collection, year, month, id); null ids pass unchanged.
SELECT collection, year, month, id, datetime, updated, source_file FROM archive_items WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collection, year, month, id
                           ORDER BY updated DESC NULLS LAST, source_file ASC NULLS LAST, datetime ASC NULLS LAST) = 1
UNION ALL
SELECT collection, year, month, id, datetime, updated, source_file FROM archive_items WHERE id IS NULL
