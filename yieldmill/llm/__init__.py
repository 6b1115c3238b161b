"""Operators that turn a text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
