"""Column expressions for timestamps, pseudonymisation, strict JSON parsing and vital-sign rules."""
