"""delaycast: arrival-delay analytics on Spark.

Reads airline on-time records (a parsed history table and raw delivered CSV
files), cleans and encodes them, fits scalers, principal components and
regressors, and scores new deliveries -- every step a Spark DataFrame job
that returns a table.

Functions that run in Python workers are shipped by value, so executors need
NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

cloudpickle.register_pickle_by_value(sys.modules[__name__])
