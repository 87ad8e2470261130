"""Text corpus preprocessing for LLM training. The rest of the library doesn't depend on it."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
