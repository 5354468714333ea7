"""Operators that prepare a text corpus for training a language model.

Documents are rows with a ``doc_id`` and a ``text``. Words are delimited by ASCII whitespace.
Offsets are zero-based and measured in code points, and end offsets are exclusive.

Per-document operators return every input row with their result columns added. Cross-document
operators first deduplicate the input by id. In both cases, extra input columns never affect the
result, and an input column with the same name as a result column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
