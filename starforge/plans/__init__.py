"""Table builders and named reports of the music and immigration models."""
