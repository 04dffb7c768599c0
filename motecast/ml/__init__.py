"""Forecasting exceedances with MLlib: model inputs, classifiers, evaluation and explanation."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
