"""Folders, tables and file ledgers on shared storage, designed so that any job can be safely interrupted and rerun."""
