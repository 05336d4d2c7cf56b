"""Incremental loads with Structured Streaming over arriving JSON Lines log files."""
