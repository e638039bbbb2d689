"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns, regardless of name, are ignored
by reporting operators and passed through by filtering operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
