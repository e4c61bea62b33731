"""logwarden: event-log auditing, retention, archiving and freshness monitoring on Spark.

The package looks after large application event logs stored as Parquet:

* ``operators`` hold DataFrame-to-DataFrame building blocks (audit joins,
  segment bookkeeping, retention and purge predicates, poll analytics);
* ``plans`` compose them into jobs that read and rewrite stored tables;
* ``streaming`` runs the freshness monitor and progress markers as
  Structured Streaming queries;
* ``sources`` read and write the stored tables with fixed schemas;
* ``functions`` hold the scalar Column expressions shared by all of them.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Pickle this package's functions by value, so Python workers need not have it installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()
