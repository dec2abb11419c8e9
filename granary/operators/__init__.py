"""DataFrame-to-DataFrame operators over the catalog, the link cache, the
document store and the archive."""
