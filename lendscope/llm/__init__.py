"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

Operators that add columns preserve all input rows and overwrite any existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
