"""Text corpus preprocessing for LLM training: filtering, deduplication, formatting and packing.

Nothing else in the library imports this package. `queries` applies each operator to its table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
