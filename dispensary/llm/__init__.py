"""Operators that prepare text for training language models.

Functions of this package that run in Python tasks are shipped by value, so
executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
