"""feedloom: recurring data feeds turned into history and ranked, analysis-ready tables, on Spark.

Sub-packages:

* ``functions``  column expressions (dates, names, keys, statuses)
* ``operators``  reusable DataFrame operators (dedup, exact tiles, type-2 history, merges)
* ``sources``    readers and sinks (table loading, delimited files, dated tables, stores)
* ``plans``      the jobs and reports built from them, one function per query
* ``streaming``  triggered Structured Streaming jobs over the same operators
"""

__version__ = "0.1.0"


def _ship_task_code_by_value() -> None:
    """Send this package's task functions (``mapInPandas`` bodies) to Python workers by value,
    so executors run them without the package being installed there."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_task_code_by_value()
