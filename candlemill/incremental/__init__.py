"""A bar store with upsert support, and its incrementally maintained views."""
