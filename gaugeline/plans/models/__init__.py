"""The bronze, silver and gold models."""
