"""Behavioural features and grade predictions from course-platform activity logs, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers used inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
