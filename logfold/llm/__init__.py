"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its task code is pickled by value and shipped to executors,
so they need NumPy, PyArrow, xxhash and the tokenizer libraries installed, but not logfold itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
