"""Column expressions: geometry access and raw-value coercion."""
