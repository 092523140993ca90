"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Reporting operators return ``doc_id`` and
their own output columns, while filtering operators preserve the input columns. In both cases, additional input columns
may have any name. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
