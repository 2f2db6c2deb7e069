"""Arrow kernels that run inside a task, for logic that has no Spark expression.

Spark partitions, seeds and sorts the input; see ``book_replay`` and ``throttle``. These modules do not
depend on the rest of the library and are pickled by value, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
