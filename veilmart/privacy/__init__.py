"""PII masking audits and k-anonymous release of aggregates."""
