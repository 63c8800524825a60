"""Queries for the file ingestion jobs and the scheduled run."""
