"""Operators that prepare a text corpus for training language models.

Input DataFrames have an integer ``doc_id`` column and a ``text`` column. Operators that add columns
preserve all rows and all other columns, and overwrite existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
