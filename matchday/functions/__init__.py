"""Column expressions used across the jobs (see ``matchday.functions.columns``)."""
