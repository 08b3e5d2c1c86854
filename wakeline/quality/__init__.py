"""Data quality checks for delivered files, keys and measures."""
