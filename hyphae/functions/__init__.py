"""Column expressions for value parsing, JSON, deterministic sampling, metrics and p-values."""
