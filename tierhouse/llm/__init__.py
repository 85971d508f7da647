"""Operators that turn a table of documents into training data for language models.

A document is a row with an integer `doc_id` and a `text`. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, including duplicates and rows with a null `doc_id`;
- empty input produces an empty result with the usual schema;
- extra columns never affect the result, and are overwritten if they share an output column's name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
