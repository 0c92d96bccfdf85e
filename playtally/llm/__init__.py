"""Operators that prepare text corpora for training language models.

They use the library's shared helpers, but nothing else in the library depends on them.
"""

from playtally.sources.calls import register_pickle_by_value

register_pickle_by_value(__name__)
