"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents or web pages.  The
operators take DataFrames and column names, keep other columns out of their
way, and return new columns or a new table; :mod:`raincanopy.llm.queries`
applies them to whole tables in a folder.
"""
