"""Operators that prepare text corpora for language-model training.

Nothing else in the library depends on this subpackage.  Each operator takes
and returns DataFrames; :mod:`reelhouse.llm.jobs` applies them to whole
tables of a data folder.
"""
