"""Operators that prepare a text corpus for language-model training.

All operators follow the same conventions. Input column names are passed as arguments. Operators
that add columns preserve all rows and other columns, and overwrite input columns of the same name.
Ids are integers. Invalid UTF-8 bytes are decoded as U+FFFD. All randomness is derived from a hash
of a seed and the data, so task retries are deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
