"""Operators that turn a crawled corpus into training data for language models.

Functions of this package travel to the workers by value, so executors need
Python with numpy and pyarrow, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
