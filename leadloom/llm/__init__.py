"""Operators for preparing language model training data. See README.md in this folder for details on each.

Operators that add columns overwrite existing columns of the same name and preserve all other input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
