"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general interface (columns and
thresholds are arguments); ``jobs`` applies them to the stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
