"""Rollbook: Spark jobs that turn inconsistent periodic extracts into clean tables and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few helpers that run in Python workers are serialised
# with their tasks and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
