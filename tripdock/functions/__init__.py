"""Column expressions and schema rules shared across jobs."""
