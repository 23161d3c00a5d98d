"""Training-data preparation: clean, deduplicate, mix and pack a corpus of documents.

Every module holds one operation as a function over DataFrames with parameters; ``queries``
applies each to the landed tables of a folder. Documents have the columns ``doc_id`` (unique
integer), ``text``, ``lang``, ``source`` and ``n_chars``; further columns are left alone.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel by value, so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
