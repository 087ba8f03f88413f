"""Metrics and text rendering for the data quality and analytics dashboards."""
