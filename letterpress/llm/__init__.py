"""Operators for preparing text corpora that language models are trained on."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so that they need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
