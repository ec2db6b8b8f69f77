"""flightlens: airline on-time analytics as composable Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions that parse and format flight fields.
* ``sources`` - the flight feed, raw CSV lines, result text files and keyed
  serving tables.
* ``operators`` - aggregations, rankings, trips, distribution fits, network
  measures, sketches and models, each a ``DataFrame -> DataFrame`` function.
* ``plans`` - named questions as functions of ``(spark, data_dir)`` and the
  job that publishes every result.
* ``streaming`` - the same results kept current over a streaming feed.
"""

__version__ = "0.1.0"


def _ship_python_steps_by_value() -> None:
    """Serialise this package's Python steps by value.

    The few Python functions that run on executors (unzipping, the normal
    CDF, grouped-map steps) then travel with the task, so executors need not
    have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_python_steps_by_value()
