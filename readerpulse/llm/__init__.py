"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise, an operator
preserves all input rows and columns and adds its own columns, overwriting any input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy, pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
