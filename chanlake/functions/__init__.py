"""Column expressions: JSON extraction, strict casts, channel and media rules."""
