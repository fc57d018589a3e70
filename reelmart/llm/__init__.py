"""Corpus preparation for language-model training: filtering, deduplication, tokenisation, sharding and archiving.

Document operators read the columns ``doc_id`` (an integer) and ``text`` and ignore all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
