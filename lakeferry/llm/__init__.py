"""Operators that turn a raw text corpus into training data.

All operators take a DataFrame of documents with `doc_id` (an integer) and `text`, and handle edge cases the same way:

- Null text is treated as empty, and long texts are never truncated.
- Reports contain one row per input row, including duplicate rows and null ids.
- Reports read only `doc_id` and `text`. Filters pass all other columns through unchanged, regardless of name.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
