"""Column expressions: exact arithmetic, calendar rules and code lists."""
