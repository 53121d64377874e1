"""Operators that turn a table of documents into training data for language models.

A document is a row with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- a *word* is a sequence of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return, and null text is treated as empty;
- texts are never truncated, regardless of length;
- each input row produces one output row, including duplicates, and empty input produces empty
  output;
- other columns are passed through, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
