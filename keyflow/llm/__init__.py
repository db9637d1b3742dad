"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame and, next to it, the query
that applies it to a table of the corpus.  Nothing outside this subpackage
imports it.
"""
