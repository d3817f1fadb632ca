"""Daily equity-price analytics on PySpark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame
transformations, ``sources`` handles storage I/O, and ``plans`` and ``streaming`` compose them into
batch and streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy helpers with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
