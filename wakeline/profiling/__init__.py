"""Data profiling: counts, summary statistics, correlations and drift."""
