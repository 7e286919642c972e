"""Domain-agnostic query patterns that preserve parallelism on large and skewed data."""
