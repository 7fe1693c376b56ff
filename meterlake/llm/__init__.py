"""Text corpus preparation for LLM training. Nothing else in the library imports this package."""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
