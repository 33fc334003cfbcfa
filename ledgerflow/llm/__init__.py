"""Operators for building text corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to the landed tables ``documents``, ``pages``, ``benchmark`` and
``labels``.  Nothing outside this subpackage imports it.
"""
