"""Column expressions: UTC date and time helpers, safe casts, field rules and spherical geometry."""
