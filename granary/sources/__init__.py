"""Readers for the catalog, the link cache, the document store and the archive."""
