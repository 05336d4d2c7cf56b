"""End-to-end jobs: each reads its inputs, builds and loads its tables, and returns
the main table read back from storage."""
