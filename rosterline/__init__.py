"""Rosterline: load nested JSON from web services into relational tables with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few Python functions that run in tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
