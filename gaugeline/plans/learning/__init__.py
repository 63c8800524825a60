"""Machine learning queries."""
