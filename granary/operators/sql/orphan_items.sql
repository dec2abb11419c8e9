-- Archive items whose granule the catalog no longer lists.
SELECT DISTINCT a.collection, a.id, a.year, a.month FROM archive_items a LEFT JOIN collections c ON c.collection_id = a.collection
WHERE NOT EXISTS (SELECT 1 FROM granules g WHERE g.title = a.id AND g.collection_concept_id = c.concept_id)
