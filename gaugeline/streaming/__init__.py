"""Structured Streaming jobs over the sensor topic.

Readings can be days late and duplicates can arrive at any time, so no watermark could bound Spark's state without
dropping rows. State bounded by device count or time range stays in Spark's state store. State that grows with data
volume is kept in date-partitioned tables, and each micro-batch reads only the affected partitions.
"""
