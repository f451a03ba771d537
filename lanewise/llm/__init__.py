"""Text corpus preprocessing for language model training.

Each module implements one operator as a DataFrame function. ``jobs`` applies the operators to the
tables in an input directory, and ``common`` contains shared utilities. Nothing else in the library
depends on this package.

All operators handle edge cases consistently. Null text is treated as empty. Every input row
produces its own output row, including duplicates and rows with a null id, and empty input produces
empty output. An output column overwrites an input column of the same name; all other input columns
are unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
