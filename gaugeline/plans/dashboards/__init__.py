"""Queries for dashboard feeds, panels and plots."""
