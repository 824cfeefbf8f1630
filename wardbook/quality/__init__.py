"""Data quality audits of the raw extracts and the impact of cleaning."""
