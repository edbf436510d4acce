"""carrinho: a Spark-native batch and streaming ETL for marketplace sales feeds.

The library turns a wide, denormalized sales export into clean, keyed tables
(customers, sellers, products, reviews, payments, orders, order lines), keeps
them current from change extracts, and derives the sales, logistics, review
and customer metrics a retail analytics team reports on.

Every transformation is a DataFrame -> DataFrame function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and plans partial (map-side) aggregation before each shuffle.
"""

__version__ = "0.1.0"

import sys as _sys

# Ship this package's functions (pandas UDF bodies, mapInPandas steps) to the
# Python workers by value, so executors run them without installing the package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
