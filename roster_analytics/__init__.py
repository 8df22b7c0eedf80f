"""Spark jobs that ingest candidate lists and district seats and check gender quota compliance."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side Python helpers by value, so this package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
