"""Text corpus preparation for language-model training: filtering, deduplication, tokenization, packing and search."""

import sys

from pyspark import cloudpickle

# Pickle functions by value into task closures so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
