"""Data ingestion: run options, paginated requests, API responses and source tables."""
