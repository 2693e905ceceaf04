"""Preparing text corpora for language-model training: deduplication, filtering, mixing, encoding."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with them, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
