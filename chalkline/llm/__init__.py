"""Operators that prepare a text corpus for training language models.

All operators take DataFrames with an integer `doc_id` and a `text` column, and follow these rules:

- Text is never truncated. Null text is treated as empty, and invalid UTF-8 is decoded as U+FFFD.
- Empty input produces an empty result with the usual schema.
- Other input columns are never read by accident, whatever their names. An operator that adds
  columns overwrites those with the same name and passes the others through.

Each operator documents how it handles null or duplicate ids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
