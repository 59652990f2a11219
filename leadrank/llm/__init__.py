"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Document operators read ``doc_id`` and
``text``. Each operator's docstring describes how it handles nulls, empty text and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
