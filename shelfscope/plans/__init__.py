"""Batch jobs that connect sources, operators and published outputs."""
