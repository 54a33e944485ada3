"""Room occupancy estimation from CO2 sensors and people-counting cameras, built on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the few executor-side functions by value, so executors need NumPy and PyArrow
# installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
