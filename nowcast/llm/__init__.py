"""Operators that prepare text for training language models, each over whole tables.

Nothing else in the library imports this package.
"""
