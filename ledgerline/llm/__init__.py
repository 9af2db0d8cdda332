"""Operators for preparing language-model training text: filtering, deduplication, decontamination, tokens.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.  Nothing else in the library depends on this package.
"""
