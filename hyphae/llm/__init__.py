"""Operators that turn web pages and raw documents into training data for language models.

Documents are rows with an integer `doc_id` and a `text`; pages have `page_id`, `url` and `html`.
Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as an empty string, and text is never truncated.
- Null ids sort last.
- Reports return one row per input row, including duplicates, and no rows for empty input.
- Extra columns are ignored by reports and passed through unchanged by filters, regardless of
  their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
