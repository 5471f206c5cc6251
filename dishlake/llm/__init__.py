"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns and follows these rules:

- Null text is treated as empty. Texts are never truncated.
- Ids may be null or duplicated. Every input row is a document, and equal rows get equal results.
- Other columns pass through, but an output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.

``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
