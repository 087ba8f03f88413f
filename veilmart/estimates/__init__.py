"""Approximate queries with known error bounds, using sketches, summaries and samples."""
