"""Relational building blocks: keyed merges, joins and quality checks."""
