"""Readers: JSON Lines and JSON documents, CSV, Parquet, and raw log text."""
