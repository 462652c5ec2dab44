"""Table sinks: versioned tables that survive restarts."""
