"""Text corpus preprocessing for language model training.

Operators take DataFrames, usually a documents table with an integer ``doc_id`` and a ``text`` column. They select
only the columns they need and define their own output schema, so extra input columns never cause name collisions.
Null text is treated as empty, text is never truncated on read, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
