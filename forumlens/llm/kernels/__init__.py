"""Kernels that tasks apply to Arrow batches. Spark handles all partitioning, grouping and joins."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
