"""Column expressions that never fail on invalid input or depend on the session time zone."""
