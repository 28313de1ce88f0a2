"""Small NumPy kernels that run inside Spark tasks, for computations that SQL cannot express.

Kernels are pickled by value with each task, so executors need NumPy and PyArrow but not this library. For
that to work, nothing in this package may import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
