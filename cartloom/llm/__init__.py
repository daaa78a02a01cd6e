"""Text preprocessing operators for language model training.

Operators take and return DataFrames. Unless documented otherwise, each reads the ``text`` column,
treats null text as empty, never truncates its input, processes duplicate rows like any others,
overwrites input columns that share a name with its outputs, passes all other columns through,
and returns an empty DataFrame for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
