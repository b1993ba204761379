"""Operators that prepare text corpora for training language models. Nothing else in kithgate depends on them."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not kithgate itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
