"""Scalar and row-level column expressions."""
