"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in, DataFrame
out) and, at its end, the job that applies it to the whole ``documents`` table
under a root folder. Nothing else in the library imports this package.
"""
