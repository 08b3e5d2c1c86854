"""Reports on ships, routes, fuels and grades."""
