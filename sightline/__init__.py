"""PySpark jobs for analytics, tabular machine learning and retrieval."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so this package doesn't need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
