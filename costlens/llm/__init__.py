"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies each of them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their job, so this package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
