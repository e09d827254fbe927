"""Text preprocessing for language-model training: filtering, deduplication, search, mixing, tokenization and packing.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
