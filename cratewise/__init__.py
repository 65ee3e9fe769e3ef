"""PySpark data warehouse jobs and reports for distributors of perishable goods."""

import sys

from pyspark import cloudpickle

# Pickle by value the few helpers that run in Python workers, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
