"""Operators that prepare text corpora and embeddings for training language models.

Each module implements one operator as a DataFrame transformation. ``queries`` applies them to the
tables in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
