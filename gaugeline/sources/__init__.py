"""Data sources: the input tables, the sensor topic and folders of delivered files."""
