"""Corpus operators for language-model training data.

Each module holds one operator over tables of documents (``doc_id``, ``text``
and any further columns).  Operators return a defined result for null and empty
texts, repeated rows and empty tables; each docstring says which.
"""

import sys

from pyspark import cloudpickle

# Functions of these modules travel to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
