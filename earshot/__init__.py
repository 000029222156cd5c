"""Listening analytics and artist recommendations on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, and ``sources``
readers and writers. ``plans`` and ``streaming`` contain the jobs built from them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few functions that run inside tasks, so executors need NumPy, pandas and
# PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
