"""Text corpus preparation for language model training: filtering, deduplication, redaction and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and read other
columns only when explicitly requested. See this package's `README.md` for details.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
