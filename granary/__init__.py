"""Spark jobs for an archive of satellite scene metadata.

The archive is built from a granule catalog: a daily cache of item-document
links, monthly files of flattened item documents stored in Hilbert-curve order,
and a published manifest over those files. Every operator is a function from
DataFrames to DataFrames; thin ``*_job(spark, root)`` functions bind them to a
folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
