"""Operators that turn a crawl into language-model training data.

Each module holds one operator over a ``documents``-like table (or ``pages``,
``conversations``); ``jobs`` applies them to a folder of tables.  Nothing else
in the library imports this package.
"""
