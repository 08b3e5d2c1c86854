"""Curve fitting, effect estimation, prediction and clustering."""
