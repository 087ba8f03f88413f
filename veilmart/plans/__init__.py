"""End-to-end jobs that orchestrate the pipeline stages and store their tables in a workspace."""
