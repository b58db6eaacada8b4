"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames.  ``queries`` holds one function
per ready-made job over the ``documents`` and ``pages`` tables.
"""
