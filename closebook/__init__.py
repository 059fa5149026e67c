"""Daily share prices on Spark: validated loads, rolling metrics, reads, audits and market analytics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize executor-side functions by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
