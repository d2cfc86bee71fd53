"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, null text is treated as empty, null and duplicate IDs are processed like any other,
columns the operator does not mention are not read, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
