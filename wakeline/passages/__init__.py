"""Carbon intensity metrics and track validation for port-to-port passage logs."""
