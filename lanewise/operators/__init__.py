"""Reusable DataFrame transformations used to build the jobs."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so that executors need numpy
# and pandas but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
