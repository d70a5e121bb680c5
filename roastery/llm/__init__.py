"""Operators for preparing language-model training data.

Each module holds one operator over plain DataFrames; ``queries`` applies
them to the tables of a folder.  ``docs`` stands for a table with at least
``doc_id`` (a long) and ``text``; other columns pass through or are ignored
as each operator says.
"""
