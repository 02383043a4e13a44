"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general interface on DataFrames;
:mod:`funnelry.llm.queries` applies them to the tables of a corpus folder.
"""
