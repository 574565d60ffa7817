"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``jobs`` holds the runnable ``(spark, root)`` functions. Nothing else in
the library imports this package. Functions that run in Python workers are sent to them by value, so the
machines of a cluster need the third-party packages but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
