"""Prepare a text corpus for language model training: filter, deduplicate, mix and pack.

Nothing else in the library imports this package. Every operator takes and returns DataFrames.
Columns added by an operator overwrite input columns of the same name; unrelated input columns
never affect the result. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
