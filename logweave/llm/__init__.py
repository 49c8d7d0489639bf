"""Operators for preparing and judging language-model training text.

Every operator is a ``DataFrame -> DataFrame`` function over a table of
documents.  ``logweave.llm.queries`` holds one ready-made job per operator
that reads a folder of tables.
"""
