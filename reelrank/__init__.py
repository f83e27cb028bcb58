"""Cleaning, profiling, recommendation and offline evaluation of movie ratings on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the NumPy helpers used in tasks are serialized with the task closure and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
