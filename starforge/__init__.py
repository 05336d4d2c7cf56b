"""starforge: dimensional ETL and analytics on Spark.

Ingests song catalogues, listening logs and visitor-arrival records, cleans them,
builds star schemas and lookup tables, loads them by append, replace or keyed
upsert (in batches or incrementally with Structured Streaming), checks their
quality and answers reports over them.  Everything is expressed with DataFrames
and Spark SQL so that Catalyst plans it and it scales out with the cluster.
"""

__all__ = ["session", "tables"]
