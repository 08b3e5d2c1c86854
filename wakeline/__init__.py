"""Spark jobs that load, validate and analyse ship fuel consumption and emissions data."""

__version__ = "0.1.0"
