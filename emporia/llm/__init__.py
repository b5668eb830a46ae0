"""Operators for preparing training text and searching vectors at scale.

The functions that run on executors are shipped by value, so workers need
numpy and pyarrow but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
