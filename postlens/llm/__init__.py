"""Operators that prepare text collections for training language models.

The functions here are pickled by value, so executors need numpy, pandas and
pyarrow (and the tokenizer library for encoding), not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
