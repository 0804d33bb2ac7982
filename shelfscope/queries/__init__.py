"""Predefined queries over a data folder. Each is a function of ``(spark, data_dir)``.

Queries that can be expressed in SQL are paired with a DuckDB reference implementation. The
reference SQL favours clarity over scalability, and the tests compare the two results.
"""

from datetime import datetime

# Load timestamp that these queries assign to clean listings, fixed to keep results deterministic.
RUN_TIME = datetime(2025, 6, 9)
