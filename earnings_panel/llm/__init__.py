"""Operators that prepare text documents as training data for language models.

The per-batch helpers are shipped to the executors with each task, so those
need PyArrow and NumPy but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
