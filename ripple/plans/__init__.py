"""The jobs, one function per query, grouped by the table they start from."""
