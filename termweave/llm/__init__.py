"""Operators that turn a raw document corpus into language-model training data.

Every operator takes a table of documents (``doc_id``, ``text`` and whatever else) and returns
a DataFrame. Python functions of this package travel to the executors by value, so executors
need the third-party packages they use but no copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
