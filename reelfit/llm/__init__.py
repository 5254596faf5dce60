"""Prepare language model training data from a text corpus.

``jobs`` contains the runnable jobs, and its sibling modules contain the operators they use. An
operator takes documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* null text is treated as empty, and long text is never truncated;
* null or duplicate ``doc_id`` values are preserved, and every input row gets its own result;
* extra columns of any name are ignored, or passed through by operators that return documents;
* empty input gives an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
