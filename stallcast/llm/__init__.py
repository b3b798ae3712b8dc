"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame
with the operator's full output, plus a thin query over a table folder.
Documents are rows with ``doc_id`` and ``text``; web pages have ``page_id``,
``url`` and ``html``.  Extra input columns are ignored unless a function says
that it returns them.  Nothing outside this subpackage imports it.
"""
