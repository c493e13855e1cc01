"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator: a function over DataFrames with its own parameters, and a
``*_job(spark, folder)`` form that reads ``<folder>/<table>.parquet`` and applies it to the whole
table.  Functions that run inside Spark tasks travel with the job, so executors need no copy of
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
