"""Preparation of language-model training data: filtering, deduplication, mixing, packing and formatting."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
