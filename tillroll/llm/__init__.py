"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames.  Functions that run inside Spark
tasks are sent to the executors with the job, so executors need numpy and
pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
