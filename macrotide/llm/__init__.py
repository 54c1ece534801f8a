"""Operators that prepare text for training language models. Nothing else in the library depends on them.

All operators follow these conventions:

- Documents have an integer ``doc_id`` and a ``text``; pages have a ``url`` and an ``html``. Embeddings have a
  ``vec_id`` and an ``embedding``. Conversations have one row per turn with ``conv_id``, ``turn``, ``role`` and ``text``.
- Other columns pass through unchanged, regardless of name. A column is overwritten only if it has the same name
  as a documented output.
- Ids may be null or duplicated. Rows with the same id and text are duplicates of one document, and all of
  them get the same result. Documents are ordered by id, nulls last, and then by a hash of the text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
