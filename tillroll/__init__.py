"""Retail analytics on Spark: sales, recommendations, segments, reviews and forecasts."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
