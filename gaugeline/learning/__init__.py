"""Models fitted on sensor readings using Spark aggregations or MLlib."""
