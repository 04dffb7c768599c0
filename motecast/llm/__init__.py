"""Operators that turn raw pages, documents and chats into training data for language models.

Nothing else in the library depends on this subpackage. Its README lists the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
