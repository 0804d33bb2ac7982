"""Skew-resistant grouping, join and sort utilities."""
