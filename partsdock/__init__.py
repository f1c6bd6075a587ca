"""Supplier catalog ingestion on Spark: validation, pricing, exports and maintenance of a vendor data lake."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
