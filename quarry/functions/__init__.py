"""Column expressions over vectors, text and times."""
