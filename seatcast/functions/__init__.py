"""Column expressions, domain constants and the checked broadcast helper."""
