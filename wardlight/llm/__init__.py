"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents with an integer ``doc_id`` and a ``text`` column.
All of them treat null text as an empty string, never truncate long input text, and return an
empty result for empty input. ``jobs`` applies each operator to a data directory.
"""

from wardlight.session import register_pickle_by_value

register_pickle_by_value(__name__)
