"""Column expressions: feed text rules and zoneless time helpers."""
