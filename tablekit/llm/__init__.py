"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator over any DataFrame; :mod:`tablekit.llm.queries` applies
them to a folder of tables.
"""
