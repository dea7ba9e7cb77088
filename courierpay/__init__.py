"""courierpay: a Spark-native courier settlement warehouse.

Couriers and deliveries arrive from a paged HTTP feed, are staged as raw
payload text, loaded incrementally into a detail layer beside orders, a
calendar and sales lines, and settled into a monthly courier ledger of
order totals, ratings, tiered pay, fees, tips and rewards in exact
decimal arithmetic.

Every job is a DataFrame plan; Python runs inside tasks only to read the
payload text format, which Spark has no built-in reader for.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Python workers may not have this package on their path, so functions
# defined here (Pandas UDFs, the feed data source) travel by value.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
