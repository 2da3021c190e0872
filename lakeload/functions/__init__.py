"""Column expressions and parameter handling shared by the jobs."""
