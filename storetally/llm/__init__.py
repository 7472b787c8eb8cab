"""Operators that turn a raw text corpus into language-model training data.

Each takes a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its helpers can run on executors that do not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
