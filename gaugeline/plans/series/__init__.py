"""Time-series analytics."""
