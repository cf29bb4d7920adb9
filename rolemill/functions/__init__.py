"""Column expressions for row-level rules, and numeric batch helpers that run on executors."""
