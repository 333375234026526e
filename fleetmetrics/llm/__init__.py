"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame with ``doc_id`` and ``text`` columns; override these names with
``id_col`` and ``text_col``. Unless documented otherwise, an operator returns one row per input row,
regardless of text length, and no rows for empty input. Operators that preserve input columns
overwrite any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
