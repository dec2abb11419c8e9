"""Structured Streaming versions of the cache and ingest bookkeeping."""
