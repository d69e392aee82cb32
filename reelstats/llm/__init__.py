"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns); ``queries`` applies them to a folder of Parquet
tables. Functions that run in Python workers are shipped by value, so the
executors need the third-party packages but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
