"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents; ``jobs`` holds
the entry points that apply them to a data folder.
"""
