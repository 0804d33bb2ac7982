"""Readers and writers for tables, raw batches, exports and job state."""
