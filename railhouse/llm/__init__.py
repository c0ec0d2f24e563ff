"""LLM training corpus preparation: filtering, deduplication, mixing, packing and search.

Nothing else in the library depends on this package. Its operators follow three conventions:

* Output columns overwrite input columns of the same name. Temporary columns never collide with
  input columns.
* Row-wise operators return a result for every row. Cross-row operators identify rows by id and
  first apply ``rows.deduplicate_by_id``.
* Empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
