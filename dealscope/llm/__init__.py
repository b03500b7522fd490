"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators read only their documented columns,
so extra columns can have any name. Null text is treated as empty. The rest of the library does not
depend on this package.
"""

from dealscope.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
