"""Batch jobs that modify stored tables and directories. Each can be interrupted at any point and safely rerun."""
