"""Time-series model recursions, implemented as Arrow-batched UDFs over one array per series.

This package only contains logic that SQL cannot express. Spark builds, splits and distributes the
series, performs model selection, and computes errors, criteria, intervals and diagnostics from the fits.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with each task so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
