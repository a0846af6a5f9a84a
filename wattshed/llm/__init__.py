"""Training corpus preparation: filtering, deduplication, scanning, mixing, sharding and packing.

Every operator takes a DataFrame with ``doc_id`` and ``text`` and handles edge cases the same way:

* Null text is treated as empty, and invalid UTF-8 as U+FFFD. Text is never truncated for performance.
* A null ``doc_id`` is preserved, but never takes precedence over a non-null id.
* Every row is a document, so duplicate rows produce duplicate results.
* Extra columns are ignored, so their names can't collide with an operator's internal columns.
  Operators that return documents pass those columns through unchanged.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
