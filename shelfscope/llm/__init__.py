"""Operators that turn crawled pages and documents into training data for language models.

Document operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name.
Unless documented otherwise, they return one row per input row, treat null text as an empty
string, handle null IDs like any other ID, and produce identical results for duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so task code runs without the package installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
