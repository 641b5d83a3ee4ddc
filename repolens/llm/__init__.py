"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies them
to the tables of a data folder.
"""
