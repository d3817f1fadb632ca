"""Column expressions: exact rounding, returns, names and text parsing."""
