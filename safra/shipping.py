"""Shipping the library's code with the Python functions Spark sends to executors."""

import sys


def ship_by_value() -> None:
    """Pickle this package's functions by value, so executors need not have it installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["safra"])
