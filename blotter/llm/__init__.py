"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them with
production settings to the tables of a dataset folder. Functions that run in
Python workers are shipped by value, so executors need numpy and pyarrow but
not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
