"""Operators that turn raw documents into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

* A document DataFrame has a ``text`` column and, where documents are compared, an integer ``doc_id``. Other columns
  pass through, but an output column overwrites an input column of the same name.
* Null text is treated as an empty string. A null ``doc_id`` sorts last.
* Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
* Intermediate tables are written under ``spark.checkpoint.dir``, so completed steps survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
