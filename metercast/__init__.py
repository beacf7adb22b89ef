"""Monthly electricity forecasts for every point of delivery, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
# This does not apply to broadcast variables, so they must hold only built-in, NumPy and Arrow values.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
