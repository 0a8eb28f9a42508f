"""spamsift: spam-account analytics for social-media posts on Apache Spark.

The package finds content polluters in a post stream and the links they spread:
it lands and parses raw posts, derives per-day account attributes, trains and
applies logistic spam models, expands suspicious links through stored web pages
into a blocklist, matches pages against that blocklist, and computes the
statistics that compare polluters with legitimate users.

Every transform is a function from DataFrames to DataFrames, so the same code
serves batch jobs and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when they run in Python
    workers, so executors need no installed copy of it."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
