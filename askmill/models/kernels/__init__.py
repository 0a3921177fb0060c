"""NumPy kernels that tasks apply to one Arrow batch of documents at a time.

These modules are pickled by value with the tasks, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
