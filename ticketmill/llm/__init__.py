"""Prepare text corpora for language model training.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text``. They read only their
documented columns, so additional columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
