"""Operators that prepare a text corpus for training language models.

Each module contains one DataFrame operator or a shared helper. ``queries`` applies the operators
to the tables in a data directory. Nothing else in the library depends on this package.
"""
