"""Data quality tests that gate the reports, and quality scores for the persons table and loads."""
