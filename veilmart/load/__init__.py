"""Load raw records into the masked persons table, keyed by id."""
