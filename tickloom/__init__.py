"""Price time series on Spark: collection, storage, summaries, alerts, reports and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize Arrow functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
