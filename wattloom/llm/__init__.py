"""Transformations that prepare a text corpus for language model training.

Each takes a DataFrame with ``doc_id`` and ``text`` columns. Those that return one row per input row
preserve the other columns, overwriting any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
