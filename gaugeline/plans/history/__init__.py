"""Queries for the SCD Type 2 sensor history."""
