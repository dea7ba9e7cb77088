"""Reusable DataFrame operators: merges with surrogate keys and rule checks."""
