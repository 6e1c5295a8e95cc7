"""Domain-agnostic DataFrame operators that take columns and constants as arguments."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy functions used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
