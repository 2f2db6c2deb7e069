"""Kernels for operations with no built-in Spark expression, run on one text or bounded block within a task.

Spark handles partitioning, grouping and sorting. These modules do not depend on the rest of the library
and are pickled by value with the tasks, so the library does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
