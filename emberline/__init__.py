"""Emberline: windows, alerts and sequence patterns over keyed sensor data, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
