"""Preparing text corpora for training language models.

Operators take and return DataFrames; ``queries`` applies each of them to the
tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` of
a folder.  Code that runs in tasks is shipped by value, so executors need not
have this package installed.
"""

from tagledger.functions.shipping import by_value

by_value(__name__)
