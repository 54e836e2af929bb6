"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Operators take documents with ``doc_id`` and ``text`` columns and handle edge cases consistently:

* Null text is treated as an empty string. Text is never truncated.
* A document is identified by both its id and its text. Duplicate rows get identical results, rows that
  share only an id are distinct documents, and null is a valid id.
* Extra columns may have any name. Operators that return documents pass them through; reports drop them.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
