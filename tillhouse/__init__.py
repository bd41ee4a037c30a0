"""Commerce analytics on Spark: from daily CSV drops to gold tables, reports, streams and models."""

import sys

from pyspark import cloudpickle

# Pickle code that runs in Python workers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
