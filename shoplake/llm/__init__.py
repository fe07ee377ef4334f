"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``shoplake.llm.queries`` applies them to the
``documents`` and ``pages`` tables and returns compact per-row results.
"""
