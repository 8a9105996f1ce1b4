"""Operators that prepare text, pages and vectors as training data.

Each module holds one operator with its own interface; ``queries`` applies
them to the standard tables, and ``corpus_pipeline`` at the top of the
repository chains five of them.  Nothing outside this package imports it.
"""
