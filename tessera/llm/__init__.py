"""Operators that prepare text for training language models.

Each module holds one operator with a general interface; ``jobs`` applies
them to the tables of a data folder.  Nothing outside this package uses it.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the query, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
