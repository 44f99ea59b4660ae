"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames and the job that applies it to
the tables of a data folder. Functions that run inside tasks are pickled with
their code, so executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
