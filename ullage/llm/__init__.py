"""Operators that prepare text corpora for training language models.

Documents are rows with a long `doc_id` and a string `text`. All operators follow these rules, in
addition to those in their own docstrings:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row, so empty input returns an empty, typed DataFrame.
- Rows with the same `doc_id` are assumed to be duplicates and get the same result.
- Other columns are ignored or passed through. Output columns overwrite those of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
