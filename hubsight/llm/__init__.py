"""Operators that prepare text corpora for training language models.

Each module holds one operator as plain functions from DataFrames to
DataFrames; ``queries`` applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run in Python workers; sending them by value lets
# them run on machines where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
