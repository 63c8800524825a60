"""Data quality tests, reconciliations and audits."""
