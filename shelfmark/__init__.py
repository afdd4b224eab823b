"""Spark recommendation analytics for a book-rating service.

The library's functions are pickled by value when Spark ships them to Python workers
(pandas functions of grouped and streaming operators), so executors only need PySpark,
pandas and numpy, not an installed copy of this package.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
