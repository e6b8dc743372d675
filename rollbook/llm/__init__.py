"""Operators that prepare a text corpus for training language models.

Nothing else in Rollbook imports this package. See the package's ``README.md`` for a description of each operator.
"""
