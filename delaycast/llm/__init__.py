"""Preparing text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames (or writes files to
shared storage).  Functions that run in Python workers are shipped by value,
so executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
