"""Prepare text corpora for language model training: filtering, deduplication, mixing and packaging.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and return one row
per input row. Unless documented otherwise:

- other columns pass through, but one with the same name as an output column is overwritten;
- null text is treated as empty, and text is never truncated;
- rows with a null or duplicate ``doc_id`` are separate documents, and identical rows get identical results;
- empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
