"""Operators for preparing language-model training text at scale.

Each module holds one operator with its general interface; ``queries`` applies
them with production settings to the tables of a data folder.
"""
