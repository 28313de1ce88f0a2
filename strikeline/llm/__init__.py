"""Operators that prepare a text corpus for language-model training.

IDs are integers, and all operators follow three rules. Rows with a null ID are dropped. Rows are deduplicated
by ID, keeping the one with the greatest content value. Empty input produces an empty result with the usual schema.

Functions that run inside tasks are pickled by value, so executors need NumPy and PyArrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
