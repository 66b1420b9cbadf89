"""Operators that turn a text corpus into training data for language models.

They take DataFrames with a ``text`` column and, where rows need an identifier, a ``doc_id``. Operators
that add columns preserve the existing ones, overwriting any with the same name as a new column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
