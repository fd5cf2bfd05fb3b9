"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function on DataFrames, and the ready-made
job that applies it to a folder of tables, ``(spark, data_dir) -> DataFrame``.
"""

import sys

from pyspark import cloudpickle

# Tasks carry these functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
