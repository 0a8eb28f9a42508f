"""Operators for preparing language-model training text.

Each module holds one operator with a DataFrame interface; ``queries`` applies
them to the tables of a data folder.
"""
