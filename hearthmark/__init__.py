"""Home-price regression on Spark: explore, prepare, cross-validate, blend, score and explain."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
