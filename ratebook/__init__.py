"""Mortality statistics on Spark: from published archives of yearly death counts to rates and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers used in Python tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
