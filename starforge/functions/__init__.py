"""Column expressions: time conversions, safe casts, dates, coordinates and keys."""
