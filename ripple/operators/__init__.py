"""Reusable DataFrame operators: parsing, running values, windows, watermarks, lookups, patterns, user functions."""
