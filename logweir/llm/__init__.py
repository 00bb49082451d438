"""Operators that prepare a text corpus for training language models.

They take documents with the columns ``doc_id`` and ``text``. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
