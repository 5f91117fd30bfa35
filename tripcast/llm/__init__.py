"""Operators that prepare text corpora for language-model training.

Operators take DataFrames and column names and never look at a storage path.
``queries`` applies them, with production settings, to a folder of tables.
"""
