"""ridelens: ride-hailing analytics, features, monitoring and models as Spark jobs.

Every job takes a SparkSession, a source of tables (a folder of parquet files or a
:class:`ridelens.sources.tables.Tables` catalog) and an explicit reference time
``as_of``; it returns a lazy DataFrame. Nothing reads the wall clock.
"""

from ridelens.functions.time import AS_OF, LOCAL_TZ

__all__ = ["AS_OF", "LOCAL_TZ"]

# Python code that runs inside Spark tasks (pandas UDFs, grouped maps) is shipped
# by value, so executors need no installed copy of this package.
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:
    pass
