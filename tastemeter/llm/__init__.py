"""Operators that prepare a text corpus for training language models.

Each module holds one operator from ``DataFrame`` to ``DataFrame``; ``queries``
applies them to a folder of tables.  Functions that run in Python workers are
shipped by value, so executors need PySpark, PyArrow, pandas and NumPy but not
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
