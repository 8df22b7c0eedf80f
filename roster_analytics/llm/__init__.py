"""Operators that prepare a text corpus for training a language model.

Each module implements one operator as DataFrame transformations, and `queries` applies them to the
stored tables. The rest of the library doesn't depend on this package.
"""
