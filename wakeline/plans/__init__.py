"""The star schema and the jobs that load and maintain it."""
