"""Turn messy public data on airport companies into analysis-ready tables with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run inside tasks by value, so the package does not have to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
