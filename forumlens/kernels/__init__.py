"""Numeric kernels that tasks apply to Arrow batches. Spark handles partitioning and all aggregation across posts."""

import sys

from pyspark import cloudpickle

# Serialize this package with the tasks, so executors need NumPy and Arrow but do not need forumlens installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
