"""Operators that turn a raw text corpus into training data for language models.

Input documents need ``doc_id`` and ``text`` columns. Operators read only the columns they reference, so
extra columns never cause name collisions. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package with each task so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
