"""Training-text operators: cleaning, deduplicating, mixing, tokenising and sharding corpora.

Nothing else in the library depends on this subpackage. ``jobs`` holds one ready-to-run
function per operator; the other modules hold the operators themselves.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks are shipped by value, so executors need NumPy and PyArrow but
# not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
