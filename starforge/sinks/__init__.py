"""Writers: replace, partitioned, staged batches, clustered tables, CSV and JDBC."""
